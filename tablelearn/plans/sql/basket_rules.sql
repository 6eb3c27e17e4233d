-- Rules lambda X: y with X non-empty, X and X+y frequent and freq(X+y) / freq(X) >= 0.8.
WITH fi AS ({{frequent_basket_itemsets}}),
cand AS (
    SELECT fi.items AS whole, fi.freq AS whole_freq, y, list_filter(fi.items, lambda x: x <> y) AS antecedent
    FROM fi, (SELECT DISTINCT unnest(items) AS y FROM fi) ys
    WHERE len(fi.items) >= 2 AND list_contains(fi.items, y)
)
SELECT cand.antecedent, [cand.y] AS consequent, CAST(cand.whole_freq AS DOUBLE) / fi.freq AS confidence
FROM cand JOIN fi ON fi.items = cand.antecedent
WHERE CAST(cand.whole_freq AS DOUBLE) / fi.freq >= 0.8
