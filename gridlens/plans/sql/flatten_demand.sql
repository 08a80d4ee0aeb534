-- Points of accepted demand documents, read with DuckDB's JSON functions.
WITH d AS (
  SELECT response_id, any_value(geo_id) AS geo_id, any_value(fetched_at) AS fetched_at,
         any_value(status) AS status, any_value(body) AS body
  FROM api_responses WHERE dataset = 'demand' GROUP BY response_id
), j AS (
  SELECT *, try_cast(body AS JSON) AS js FROM d
  WHERE status = 200 AND body IS NOT NULL AND NOT regexp_full_match(body, '\s*')
), el AS (SELECT response_id, geo_id, fetched_at, unnest(json_extract(js, '$.included[*]')) AS e FROM j WHERE js IS NOT NULL),
pts AS (SELECT response_id, geo_id, fetched_at, e, unnest(json_extract(e, '$.attributes.values[*]')) AS p FROM el),
bad AS (
  SELECT response_id FROM el WHERE json_extract_string(e, '$.attributes.title') IS NULL
  UNION SELECT response_id FROM pts
        WHERE json_extract_string(p, '$.datetime') IS NULL
           OR NOT regexp_full_match(json_extract_string(p, '$.datetime'),
                                    '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{2}:\d{2}')
)
SELECT response_id, geo_id, fetched_at,
       try_cast(substr(json_extract_string(p, '$.datetime'), 1, 10) AS DATE) AS day,
       json_extract_string(e, '$.attributes.title') AS series, json_extract(p, '$.value')::DOUBLE AS value_mwh
FROM pts WHERE response_id NOT IN (SELECT response_id FROM bad)
