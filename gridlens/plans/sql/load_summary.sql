-- Outcome and flattened row count of every fetched window, with running
-- totals of rows and failures per dataset and area in fetch order.
WITH c AS (
{{check_responses}}
), f AS (
  SELECT response_id, any_value(fetched_at) AS fetched_at FROM api_responses GROUP BY response_id
), o AS (
  SELECT c.response_id, c.dataset, c.geo_id, c.window_start, c.window_end, f.fetched_at,
         CASE WHEN c.reason IS NOT NULL THEN c.reason
              WHEN c.points > 0 THEN 'ok' ELSE 'empty' END AS outcome,
         CASE WHEN c.reason IS NULL THEN c.points ELSE 0 END AS rows
  FROM c JOIN f USING (response_id)
)
SELECT response_id, dataset, geo_id, window_start, window_end, fetched_at, outcome,
       CAST(rows AS BIGINT) AS rows,
       CAST(SUM(rows) OVER w AS BIGINT) AS running_rows,
       CAST(SUM(CASE WHEN outcome IN ('ok', 'empty') THEN 0 ELSE 1 END) OVER w AS BIGINT) AS running_failed
FROM o
WINDOW w AS (PARTITION BY dataset, geo_id ORDER BY fetched_at ASC NULLS FIRST, response_id ASC NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
