-- Multinomial Naive Bayes parameters (smoothing 1, three features) from the training rows.
WITH train AS (
    SELECT * FROM ({{count_vector_rows_with_side}}) WHERE is_train
), per_class AS (
    SELECT label, count(*) AS n_c, sum(features[1]) AS s1, sum(features[2]) AS s2, sum(features[3]) AS s3 FROM train GROUP BY label
), totals AS (
    SELECT sum(n_c) AS n, count(*) AS c FROM per_class
), params AS (
    SELECT label, ln((n_c + 1.0) / (n + c * 1.0)) AS log_prior, s1, s2, s3, s1 + s2 + s3 AS st FROM per_class, totals
)
SELECT label, 0 AS feature_idx, log_prior, ln((s1 + 1.0) / (st + 3.0)) AS log_theta FROM params
UNION ALL SELECT label, 1, log_prior, ln((s2 + 1.0) / (st + 3.0)) FROM params
UNION ALL SELECT label, 2, log_prior, ln((s3 + 1.0) / (st + 3.0)) FROM params
