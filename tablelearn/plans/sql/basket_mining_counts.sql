-- Number of baskets, frequent itemsets and rules.
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({{basket_sets}})) AS n_baskets,
       (SELECT CAST(count(*) AS BIGINT) FROM ({{frequent_basket_itemsets}})) AS n_itemsets,
       (SELECT CAST(count(*) AS BIGINT) FROM ({{basket_rules}})) AS n_rules
