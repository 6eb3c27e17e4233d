-- Sparse vectors 'label i:v ...': trimmed, blank and '#' lines skipped, indices 1..780 strictly
-- ascending, written 0-based.
WITH lines AS (
    SELECT DISTINCT file, line_no, value FROM libsvm_lines
), trimmed AS (
    SELECT file, line_no, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS v FROM lines
), pieces AS (
    SELECT file, line_no, list_filter(string_split(v, ' '), lambda x: x <> '') AS pc
    FROM trimmed WHERE v <> '' AND NOT starts_with(v, '#')
), pairs AS (
    SELECT file, line_no, pc[1] AS label_piece, pc[2:] AS pairs FROM pieces
), typed AS (
    SELECT *,
        list_transform(pairs, lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx,
        list_transform(pairs, lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS vals
    FROM pairs
)
SELECT TRY_CAST(label_piece AS DOUBLE) AS label, list_transform(idx, lambda i: i - 1) AS indices, vals AS "values", file, line_no
FROM typed
WHERE regexp_full_match(label_piece, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(label_piece AS DOUBLE))
  AND coalesce(list_aggregate(list_transform(pairs, lambda x: regexp_full_match(x, '[0-9]+:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')), 'bool_and'), true)
  AND coalesce(list_aggregate(list_transform(idx, lambda i: i IS NOT NULL AND i BETWEEN 1 AND 780), 'bool_and'), true)
  AND (len(idx) <= 1 OR list_aggregate(list_transform(range(2, len(idx) + 1), lambda k: idx[k] > idx[k - 1]), 'bool_and'))
  AND coalesce(list_aggregate(list_transform(vals, lambda x: x IS NOT NULL AND isfinite(x)), 'bool_and'), true)
