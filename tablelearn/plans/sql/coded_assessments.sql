-- Coded assessments: P 3, A 2, N 1, NB 1, B 0, anything else 0 (exact, case-sensitive).
WITH lines AS (
    SELECT DISTINCT file, line_no, value FROM qualitative_lines
), pieces AS (
    SELECT file, line_no, string_split(regexp_replace(value, ',+$', ''), ',') AS p FROM lines WHERE value <> ''
), coded AS (
    SELECT file, line_no, list_transform(p[1:7], lambda c: CASE c WHEN 'P' THEN 3.0 WHEN 'A' THEN 2.0 WHEN 'N' THEN 1.0
                                                     WHEN 'NB' THEN 1.0 WHEN 'B' THEN 0.0 ELSE 0.0 END::DOUBLE) AS codes
    FROM pieces WHERE len(p) >= 7
)
SELECT codes[7] AS label, codes[1:6] AS features, file, line_no FROM coded
