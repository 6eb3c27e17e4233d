-- Typed second-export ratings: 'user::item::rating[::...]', at least three pieces after dropping
-- trailing empty pieces; of the copies of a line that parse, the earliest known arrival is kept.
WITH pieces AS (
    SELECT file, line_no, value, received_at, string_split(regexp_replace(value, '(::)+$', ''), '::') AS p FROM colon_rating_lines
), typed AS (
    SELECT file, line_no, received_at, value,
        CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS u,
        CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS i,
        CASE WHEN regexp_full_match(p[3], '[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')
             THEN TRY_CAST(regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS r
    FROM pieces
    WHERE value <> '' AND len(p) >= 3
)
SELECT CAST(u AS INTEGER) AS user_id, CAST(i AS INTEGER) AS item_id, r AS rating, received_at, file, line_no
FROM typed
WHERE u BETWEEN -2147483648 AND 2147483647
  AND i BETWEEN -2147483648 AND 2147483647
  AND r IS NOT NULL AND isfinite(r)
QUALIFY row_number() OVER (PARTITION BY file, line_no ORDER BY received_at IS NULL, received_at, value) = 1
