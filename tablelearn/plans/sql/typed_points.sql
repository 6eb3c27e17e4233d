-- 3-D points 'x y z' on single spaces (trailing spaces dropped), all finite.
WITH lines AS (
    SELECT DISTINCT file, line_no, value FROM point_lines
), pieces AS (
    SELECT file, line_no, string_split(regexp_replace(value, ' +$', ''), ' ') AS v FROM lines WHERE value <> ''
), typed AS (
    SELECT file, line_no, v,
        list_transform(v, lambda x: TRY_CAST(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) AS features
    FROM pieces
)
SELECT features, file, line_no FROM typed
WHERE list_aggregate(list_transform(v, lambda x: regexp_full_match(x, '[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')), 'bool_and')
  AND len(v) = 3
  AND list_aggregate(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)), 'bool_and')
