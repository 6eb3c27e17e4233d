-- Risk assessments: seven comma-separated codes kept verbatim (trailing empty pieces dropped).
WITH lines AS (
    SELECT DISTINCT file, line_no, value FROM qualitative_lines
), pieces AS (
    SELECT file, line_no, string_split(regexp_replace(value, ',+$', ''), ',') AS p FROM lines WHERE value <> ''
)
SELECT p[1] AS industrial_risk, p[2] AS management_risk, p[3] AS financial_flexibility, p[4] AS credibility,
       p[5] AS competitiveness, p[6] AS operating_risk, p[7] AS outcome, file, line_no
FROM pieces WHERE len(p) >= 7
