-- Parsed count vectors with their keyed 60/40 side.
SELECT *, ('0x' || substr(md5('11:' || file || ':' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.6 AS is_train
FROM ({{typed_count_vectors}})
