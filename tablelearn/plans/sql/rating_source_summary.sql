-- Valid ratings, exact distinct users and items, and the largest single-item share, per source and overall.
WITH tagged AS (
    SELECT 'rating_lines' AS source, user_id, item_id FROM ({{typed_ratings}})
    UNION ALL SELECT 'colon_rating_lines', user_id, item_id FROM ({{typed_colon_ratings}})
), both_sources AS (
    SELECT source, user_id, item_id FROM tagged UNION ALL SELECT 'all', user_id, item_id FROM tagged
), items AS (
    SELECT source, item_id, count(*) AS n FROM both_sources GROUP BY source, item_id
), per AS (
    SELECT source, sum(n) AS n_ratings, count(*) AS n_items, max(n) AS top FROM items GROUP BY source
), users AS (
    SELECT source, count(DISTINCT user_id) AS n_users FROM both_sources GROUP BY source
)
SELECT s.source, CAST(coalesce(per.n_ratings, 0) AS BIGINT) AS n_ratings, CAST(coalesce(users.n_users, 0) AS BIGINT) AS n_users,
       CAST(coalesce(per.n_items, 0) AS BIGINT) AS n_items, per.top / per.n_ratings AS hot_item_share
FROM (VALUES ('rating_lines'), ('colon_rating_lines'), ('all')) AS s(source)
LEFT JOIN per USING (source) LEFT JOIN users USING (source)
