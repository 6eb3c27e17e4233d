-- Early-stopped full-batch gradient descent (linear, ridge 0.01, lasso 0.01), stepping over the
-- training rows at every iteration: w = 0, eta = 1 / sqrt(t), at most 100 steps, stop after t > 1
-- when ||w' - w|| < 0.001 max(||w'||, 1).
WITH RECURSIVE train AS (
    SELECT features AS x, label AS y FROM ({{typed_regression_points}})
    WHERE ('0x' || substr(md5('11:' || file || ':' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.8
), gd(method, t, w1, w2, w3, w4, w5, w6, w7, w8, done) AS (
    SELECT m, 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, false FROM (VALUES ('linear'), ('ridge'), ('lasso')) ms(m)
    UNION ALL
    SELECT method, t + 1, n1, n2, n3, n4, n5, n6, n7, n8,
           t + 1 > 1 AND sqrt((n1 - w1) * (n1 - w1) + (n2 - w2) * (n2 - w2) + (n3 - w3) * (n3 - w3) + (n4 - w4) * (n4 - w4) + (n5 - w5) * (n5 - w5) + (n6 - w6) * (n6 - w6) + (n7 - w7) * (n7 - w7) + (n8 - w8) * (n8 - w8)) < 0.001 * greatest(sqrt(n1 * n1 + n2 * n2 + n3 * n3 + n4 * n4 + n5 * n5 + n6 * n6 + n7 * n7 + n8 * n8), 1.0)
    FROM (
        SELECT gd.method, gd.t, gd.w1, gd.w2, gd.w3, gd.w4, gd.w5, gd.w6, gd.w7, gd.w8,
        CASE gd.method WHEN 'linear' THEN gd.w1 - e.eta * g.g1 WHEN 'ridge' THEN gd.w1 * (1 - e.eta * 0.01) - e.eta * g.g1 ELSE sign(gd.w1 - e.eta * g.g1) * greatest(abs(gd.w1 - e.eta * g.g1) - e.eta * 0.01, 0.0) END AS n1,
        CASE gd.method WHEN 'linear' THEN gd.w2 - e.eta * g.g2 WHEN 'ridge' THEN gd.w2 * (1 - e.eta * 0.01) - e.eta * g.g2 ELSE sign(gd.w2 - e.eta * g.g2) * greatest(abs(gd.w2 - e.eta * g.g2) - e.eta * 0.01, 0.0) END AS n2,
        CASE gd.method WHEN 'linear' THEN gd.w3 - e.eta * g.g3 WHEN 'ridge' THEN gd.w3 * (1 - e.eta * 0.01) - e.eta * g.g3 ELSE sign(gd.w3 - e.eta * g.g3) * greatest(abs(gd.w3 - e.eta * g.g3) - e.eta * 0.01, 0.0) END AS n3,
        CASE gd.method WHEN 'linear' THEN gd.w4 - e.eta * g.g4 WHEN 'ridge' THEN gd.w4 * (1 - e.eta * 0.01) - e.eta * g.g4 ELSE sign(gd.w4 - e.eta * g.g4) * greatest(abs(gd.w4 - e.eta * g.g4) - e.eta * 0.01, 0.0) END AS n4,
        CASE gd.method WHEN 'linear' THEN gd.w5 - e.eta * g.g5 WHEN 'ridge' THEN gd.w5 * (1 - e.eta * 0.01) - e.eta * g.g5 ELSE sign(gd.w5 - e.eta * g.g5) * greatest(abs(gd.w5 - e.eta * g.g5) - e.eta * 0.01, 0.0) END AS n5,
        CASE gd.method WHEN 'linear' THEN gd.w6 - e.eta * g.g6 WHEN 'ridge' THEN gd.w6 * (1 - e.eta * 0.01) - e.eta * g.g6 ELSE sign(gd.w6 - e.eta * g.g6) * greatest(abs(gd.w6 - e.eta * g.g6) - e.eta * 0.01, 0.0) END AS n6,
        CASE gd.method WHEN 'linear' THEN gd.w7 - e.eta * g.g7 WHEN 'ridge' THEN gd.w7 * (1 - e.eta * 0.01) - e.eta * g.g7 ELSE sign(gd.w7 - e.eta * g.g7) * greatest(abs(gd.w7 - e.eta * g.g7) - e.eta * 0.01, 0.0) END AS n7,
        CASE gd.method WHEN 'linear' THEN gd.w8 - e.eta * g.g8 WHEN 'ridge' THEN gd.w8 * (1 - e.eta * 0.01) - e.eta * g.g8 ELSE sign(gd.w8 - e.eta * g.g8) * greatest(abs(gd.w8 - e.eta * g.g8) - e.eta * 0.01, 0.0) END AS n8
        FROM gd,
        LATERAL (SELECT 1.0 / sqrt(gd.t + 1) AS eta) e,
        LATERAL (SELECT
            avg((gd.w1*x[1] + gd.w2*x[2] + gd.w3*x[3] + gd.w4*x[4] + gd.w5*x[5] + gd.w6*x[6] + gd.w7*x[7] + gd.w8*x[8] - y) * x[1]) AS g1,
            avg((gd.w1*x[1] + gd.w2*x[2] + gd.w3*x[3] + gd.w4*x[4] + gd.w5*x[5] + gd.w6*x[6] + gd.w7*x[7] + gd.w8*x[8] - y) * x[2]) AS g2,
            avg((gd.w1*x[1] + gd.w2*x[2] + gd.w3*x[3] + gd.w4*x[4] + gd.w5*x[5] + gd.w6*x[6] + gd.w7*x[7] + gd.w8*x[8] - y) * x[3]) AS g3,
            avg((gd.w1*x[1] + gd.w2*x[2] + gd.w3*x[3] + gd.w4*x[4] + gd.w5*x[5] + gd.w6*x[6] + gd.w7*x[7] + gd.w8*x[8] - y) * x[4]) AS g4,
            avg((gd.w1*x[1] + gd.w2*x[2] + gd.w3*x[3] + gd.w4*x[4] + gd.w5*x[5] + gd.w6*x[6] + gd.w7*x[7] + gd.w8*x[8] - y) * x[5]) AS g5,
            avg((gd.w1*x[1] + gd.w2*x[2] + gd.w3*x[3] + gd.w4*x[4] + gd.w5*x[5] + gd.w6*x[6] + gd.w7*x[7] + gd.w8*x[8] - y) * x[6]) AS g6,
            avg((gd.w1*x[1] + gd.w2*x[2] + gd.w3*x[3] + gd.w4*x[4] + gd.w5*x[5] + gd.w6*x[6] + gd.w7*x[7] + gd.w8*x[8] - y) * x[7]) AS g7,
            avg((gd.w1*x[1] + gd.w2*x[2] + gd.w3*x[3] + gd.w4*x[4] + gd.w5*x[5] + gd.w6*x[6] + gd.w7*x[7] + gd.w8*x[8] - y) * x[8]) AS g8
            FROM train) g
        WHERE NOT gd.done AND gd.t < 100
    )
)
SELECT method, t AS iterations, [w1, w2, w3, w4, w5, w6, w7, w8] AS weights
FROM gd QUALIFY row_number() OVER (PARTITION BY method ORDER BY t DESC) = 1
