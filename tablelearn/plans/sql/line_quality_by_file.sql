-- Per table and file: delivered rows, distinct lines, repeats, empty lines, rejected and skipped lines.
WITH raw AS (
    SELECT 'rating_lines' AS table_name, file, line_no, value FROM rating_lines
    UNION ALL SELECT 'colon_rating_lines', file, line_no, value FROM colon_rating_lines
    UNION ALL SELECT 'count_vector_lines', file, line_no, value FROM count_vector_lines
    UNION ALL SELECT 'regression_lines', file, line_no, value FROM regression_lines
    UNION ALL SELECT 'libsvm_lines', file, line_no, value FROM libsvm_lines
    UNION ALL SELECT 'qualitative_lines', file, line_no, value FROM qualitative_lines
    UNION ALL SELECT 'point_lines', file, line_no, value FROM point_lines
    UNION ALL SELECT 'basket_lines', file, line_no, value FROM basket_lines
), delivered AS (
    SELECT table_name, file, count(*) AS n_rows FROM raw GROUP BY table_name, file
), lines AS (
    SELECT table_name, file, line_no, any_value(value) AS value FROM raw GROUP BY table_name, file, line_no
), per_file AS (
    SELECT table_name, file, count(*) AS n_lines, sum(CASE WHEN value = '' THEN 1 ELSE 0 END) AS n_empty,
           sum(CASE WHEN table_name = 'libsvm_lines'
                     AND (regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = ''
                          OR starts_with(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '#'))
                    THEN 1 ELSE 0 END) AS n_skipped
    FROM lines GROUP BY table_name, file
), accepted AS (
    SELECT 'rating_lines' AS table_name, file, count(*) AS n FROM ({{typed_ratings}}) GROUP BY file
    UNION ALL SELECT 'colon_rating_lines', file, count(*) FROM ({{typed_colon_ratings}}) GROUP BY file
    UNION ALL SELECT 'count_vector_lines', file, count(*) FROM ({{typed_count_vectors}}) GROUP BY file
    UNION ALL SELECT 'regression_lines', file, count(*) FROM ({{typed_regression_points}}) GROUP BY file
    UNION ALL SELECT 'libsvm_lines', file, count(*) FROM ({{typed_libsvm}}) GROUP BY file
    UNION ALL SELECT 'qualitative_lines', file, count(*) FROM ({{typed_assessments}}) GROUP BY file
    UNION ALL SELECT 'point_lines', file, count(*) FROM ({{typed_points}}) GROUP BY file
    UNION ALL SELECT 'basket_lines', file, count(*) FROM ({{basket_sets}}) GROUP BY file
)
SELECT d.table_name, d.file, CAST(d.n_rows AS BIGINT) AS n_rows, CAST(p.n_lines AS BIGINT) AS n_lines,
       CAST(d.n_rows - p.n_lines AS BIGINT) AS n_repeated, CAST(p.n_empty AS BIGINT) AS n_empty,
       CAST(p.n_lines - coalesce(a.n, 0) - p.n_skipped AS BIGINT) AS n_rejected, CAST(p.n_skipped AS BIGINT) AS n_skipped
FROM delivered d JOIN per_file p USING (table_name, file) LEFT JOIN accepted a USING (table_name, file)
