-- Keyed split side of every accepted labeled row: u = md5('11:file:line_no') first 32 bits / 2^32.
WITH accepted AS (
    SELECT 'count_vector_lines' AS table_name, file, line_no, 0.6 AS fraction FROM ({{typed_count_vectors}})
    UNION ALL SELECT 'qualitative_lines', file, line_no, 0.6 FROM ({{typed_assessments}})
    UNION ALL SELECT 'libsvm_lines', file, line_no, 0.7 FROM ({{typed_libsvm}})
    UNION ALL SELECT 'regression_lines', file, line_no, 0.8 FROM ({{typed_regression_points}})
    UNION ALL SELECT 'colon_rating_lines', file, line_no, 0.8 FROM ({{typed_colon_ratings}})
), drawn AS (
    SELECT table_name, file, line_no, fraction,
           ('0x' || substr(md5('11:' || file || ':' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS u
    FROM accepted
)
SELECT table_name, file, line_no, u, CASE WHEN u < fraction THEN 'train' ELSE 'test' END AS side FROM drawn
