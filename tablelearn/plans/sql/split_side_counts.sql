-- Training and test row counts of each labeled table under its keyed split.
SELECT table_name,
       CAST(sum(CASE WHEN side = 'train' THEN 1 ELSE 0 END) AS BIGINT) AS n_train,
       CAST(sum(CASE WHEN side = 'test' THEN 1 ELSE 0 END) AS BIGINT) AS n_test,
       CAST(count(*) AS BIGINT) AS n_total
FROM ({{keyed_split_sides}}) GROUP BY table_name
