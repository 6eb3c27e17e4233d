-- Predicted label of every held-out count vector: argmax of the class score, ties to the smaller label.
WITH params AS ({{naive_bayes_log_parameters}}),
classes AS (
    SELECT label, any_value(log_prior) AS log_prior,
           max(CASE WHEN feature_idx = 0 THEN log_theta END) AS t1,
           max(CASE WHEN feature_idx = 1 THEN log_theta END) AS t2,
           max(CASE WHEN feature_idx = 2 THEN log_theta END) AS t3
    FROM params GROUP BY label
), test AS (
    SELECT * FROM ({{count_vector_rows_with_side}}) WHERE NOT is_train
), scored AS (
    SELECT test.file, test.line_no, test.label, test.features, classes.label AS candidate,
           classes.log_prior + classes.t1 * test.features[1] + classes.t2 * test.features[2] + classes.t3 * test.features[3] AS score
    FROM test, classes
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file, line_no ORDER BY score DESC, candidate ASC) AS r FROM scored
)
SELECT file, line_no, label, candidate AS prediction, features FROM ranked WHERE r = 1
