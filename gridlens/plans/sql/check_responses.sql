-- Verdict of every distinct landed document, with DuckDB's own JSON reader.
WITH d AS (
  SELECT response_id, any_value(dataset) AS dataset, any_value(geo_id) AS geo_id,
         any_value(window_start) AS window_start, any_value(window_end) AS window_end,
         any_value(status) AS status, any_value(body) AS body
  FROM api_responses GROUP BY response_id
), j AS (
  SELECT *, CASE WHEN status = 200 AND body IS NOT NULL AND NOT regexp_full_match(body, '\s*')
                 THEN try_cast(body AS JSON) END AS js
  FROM d
), el AS (
  SELECT response_id, dataset, unnest(json_extract(js, '$.included[*]')) AS e FROM j WHERE js IS NOT NULL
), fl AS (
  SELECT response_id, e, unnest(json_extract(e, '$.attributes.content[*]')) AS f FROM el WHERE dataset = 'exchanges'
), pts AS (
  SELECT response_id, unnest(json_extract(e, '$.attributes.values[*]')) AS p FROM el WHERE dataset <> 'exchanges'
  UNION ALL
  SELECT response_id, unnest(json_extract(f, '$.attributes.values[*]')) FROM fl
), bad AS (
  SELECT response_id FROM el WHERE json_extract_string(e, '$.attributes.title') IS NULL
  UNION SELECT response_id FROM fl WHERE json_extract_string(f, '$.attributes.title') IS NULL
  UNION SELECT response_id FROM pts
        WHERE json_extract_string(p, '$.datetime') IS NULL
           OR NOT regexp_full_match(json_extract_string(p, '$.datetime'),
                                    '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{2}:\d{2}')
), n AS (SELECT response_id, COUNT(*) AS points FROM pts GROUP BY response_id)
SELECT j.response_id, j.dataset, j.geo_id, j.window_start, j.window_end, j.status,
       CASE WHEN j.status IS NULL OR j.status <> 200 THEN 'status'
            WHEN j.body IS NULL OR regexp_full_match(j.body, '\s*') THEN 'blank'
            WHEN j.js IS NULL OR json_type(j.js) <> 'OBJECT' THEN 'json'
            WHEN j.response_id IN (SELECT response_id FROM bad) THEN 'shape' END AS reason,
       CASE WHEN j.status = 200 AND j.js IS NOT NULL AND json_type(j.js) = 'OBJECT'
             AND j.response_id NOT IN (SELECT response_id FROM bad)
            THEN COALESCE(n.points, 0) END AS points
FROM j LEFT JOIN n USING (response_id)
