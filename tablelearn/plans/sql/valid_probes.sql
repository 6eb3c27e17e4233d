-- Valid probe requests: known model, comma-separated finite numbers of the model's width.
WITH req AS (
    SELECT request_id, model, value, requested_at,
           string_split(regexp_replace(value, ',+$', ''), ',') AS p,
           CASE model WHEN 'naive_bayes' THEN 3 WHEN 'kmeans' THEN 3 WHEN 'linear' THEN 8
                      WHEN 'ridge' THEN 8 WHEN 'lasso' THEN 8 END AS width
    FROM probe_lines
), typed AS (
    SELECT *, list_transform(p, lambda x: TRY_CAST(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) AS features
    FROM req WHERE width IS NOT NULL AND value IS NOT NULL AND value <> ''
)
SELECT request_id, model, features, requested_at FROM typed
WHERE list_aggregate(list_transform(p, lambda x: regexp_full_match(x, '[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')), 'bool_and')
  AND len(p) = width
  AND list_aggregate(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)), 'bool_and')
