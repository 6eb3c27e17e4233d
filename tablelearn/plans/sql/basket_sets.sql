-- Baskets: distinct non-empty items sorted by code point; every line is a basket.
WITH lines AS (
    SELECT DISTINCT file, line_no, value FROM basket_lines
), items AS (
    SELECT file, line_no, list_sort(list_distinct(list_filter(string_split(value, ' '), lambda x: x <> ''))) AS items FROM lines
)
SELECT items, CAST(len(items) AS INTEGER) AS n_items, file, line_no FROM items
