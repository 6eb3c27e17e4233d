-- Training and test sizes, steps taken and test RMSE of each descent method.
WITH pairs AS ({{regression_test_pairs}}),
fit AS ({{gradient_descent_weights}}),
n AS (
    SELECT count(*) AS n_train FROM ({{typed_regression_points}})
    WHERE ('0x' || substr(md5('11:' || file || ':' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.8
),
m AS (SELECT method, count(*) AS n_test, sqrt(avg((label - prediction) * (label - prediction))) AS test_rmse FROM pairs GROUP BY method)
SELECT fit.method, CAST((SELECT n_train FROM n) AS BIGINT) AS n_train, CAST(coalesce(m.n_test, 0) AS BIGINT) AS n_test,
       CAST(fit.iterations AS INTEGER) AS iterations, m.test_rmse
FROM fit LEFT JOIN m USING (method)
