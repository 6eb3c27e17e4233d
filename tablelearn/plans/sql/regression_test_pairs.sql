-- Held-out regression points with each method's prediction w.x.
WITH fit AS ({{gradient_descent_weights}}),
test AS (
    SELECT * FROM ({{typed_regression_points}})
    WHERE NOT ('0x' || substr(md5('11:' || file || ':' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.8
)
SELECT fit.method, test.file, test.line_no, test.label,
       list_sum(list_transform(range(1, 9), lambda i: fit.weights[i] * test.features[i])) AS prediction
FROM fit, test
