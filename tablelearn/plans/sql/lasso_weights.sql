-- Weights of the early-stopped lasso descent, one row per feature; no intercept.
SELECT CAST(i - 1 AS INTEGER) AS feature_idx, weights[i] AS weight, 0.0::DOUBLE AS intercept
FROM ({{gradient_descent_weights}}) fit, range(1, 9) r(i)
WHERE fit.method = 'lasso'
