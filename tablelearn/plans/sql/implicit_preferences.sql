-- Signed preference strength (rating - 2.5) and the liked flag of every second-export rating.
SELECT user_id, item_id, rating - 2.5 AS strength, CASE WHEN rating - 2.5 > 0 THEN 1.0 ELSE 0.0 END AS liked, file, line_no
FROM ({{typed_colon_ratings}})
