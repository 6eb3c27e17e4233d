-- '[a,b], 4' per frequent itemset.
SELECT '[' || array_to_string(items, ',') || '], ' || CAST(freq AS VARCHAR) AS line FROM ({{frequent_basket_itemsets}})
