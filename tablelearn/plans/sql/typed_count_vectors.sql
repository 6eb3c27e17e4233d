-- Count vectors 'label,c1 c2 c3': three finite non-negative counts.
WITH lines AS (
    SELECT DISTINCT file, line_no, value FROM count_vector_lines
), fields AS (
    SELECT file, line_no, value, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM lines
), pieces AS (
    SELECT file, line_no, f[1] AS label_piece,
           string_split(regexp_replace(regexp_replace(f[2], '^ +| +$', '', 'g'), ' +$', ''), ' ') AS v
    FROM fields WHERE value <> '' AND len(f) >= 2
), typed AS (
    SELECT file, line_no, label_piece, v,
        TRY_CAST(regexp_replace(label_piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) AS label,
        list_transform(v, lambda x: TRY_CAST(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) AS features
    FROM pieces
)
SELECT label, features, file, line_no
FROM typed
WHERE regexp_full_match(label_piece, '[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')
  AND label IS NOT NULL AND isfinite(label)
  AND coalesce(list_aggregate(list_transform(v, lambda x: regexp_full_match(x, '[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')), 'bool_and'), true)
  AND len(v) = 3
  AND coalesce(list_aggregate(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x) AND x >= 0), 'bool_and'), true)
