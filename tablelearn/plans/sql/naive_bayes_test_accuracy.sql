-- Held-out accuracy of the count-vector classifier.
WITH p AS ({{naive_bayes_test_predictions}}),
n AS (SELECT count(*) AS n_train FROM ({{count_vector_rows_with_side}}) WHERE is_train)
SELECT CAST((SELECT n_train FROM n) AS BIGINT) AS n_train,
       CAST(count(*) AS BIGINT) AS n_test,
       CAST(coalesce(sum(CASE WHEN prediction = label THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_correct,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       100.0 * avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy_pct
FROM p
