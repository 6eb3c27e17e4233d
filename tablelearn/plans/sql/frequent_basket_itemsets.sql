-- Itemsets in at least ceil(0.5 N) baskets, by enumerating subsets of the frequent single items
-- (an itemset can only be frequent if all its items are).
WITH b AS ({{basket_sets}}),
n AS (SELECT count(*) AS n FROM b),
singles AS (
    SELECT item FROM (SELECT unnest(items) AS item FROM b) GROUP BY item
    HAVING count(*) >= (SELECT ceil(0.5 * n) FROM n)
),
f AS (SELECT coalesce(list_sort(list(item)), []) AS f FROM singles),
masks AS (SELECT range AS m FROM range(1, (SELECT CAST(1 AS BIGINT) << len(f) FROM f))),
sets AS (SELECT list_filter(f, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items FROM f, masks),
counted AS (SELECT items, (SELECT count(*) FROM b WHERE list_has_all(b.items, sets.items)) AS freq FROM sets)
SELECT items, CAST(freq AS BIGINT) AS freq FROM counted WHERE freq >= (SELECT ceil(0.5 * n) FROM n)
