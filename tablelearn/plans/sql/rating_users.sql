-- Distinct users with at least one valid rating.
SELECT DISTINCT user_id FROM ({{typed_ratings}})
