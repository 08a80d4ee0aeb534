-- Backfill request windows from 2024-01-01 to 2026-03-31 for every area.
WITH a AS (SELECT DISTINCT geo_id FROM api_responses),
y AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-03-31', INTERVAL 1 YEAR)) AS DATE) AS ws),
m AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-03-31', INTERVAL 1 MONTH)) AS DATE) AS ws),
w AS (
  SELECT ds.dataset, a.geo_id, y.ws AS window_start, CAST(y.ws + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) AS window_end
  FROM a, y, (VALUES ('generation'), ('demand'), ('emissions'), ('exchanges')) ds(dataset)
  UNION ALL
  SELECT 'prices', a.geo_id, m.ws, last_day(m.ws) FROM a, m
)
SELECT dataset, geo_id, window_start, window_end,
       strftime(window_start, '%Y-%m-%d') || 'T00:00' AS request_start,
       strftime(window_end, '%Y-%m-%d') || 'T23:59' AS request_end
FROM w
