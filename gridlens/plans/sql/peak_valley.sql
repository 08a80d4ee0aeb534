-- Evening peak band against the afternoon valley band in 2026 (half even, 1 place).
WITH b AS (
  SELECT geo_id, CAST(year(day) AS INTEGER) AS year,
         CASE WHEN local_time >= '22:00:00' THEN 'h22_23' WHEN local_time >= '18:00:00' THEN 'h18_21'
              WHEN local_time >= '14:00:00' THEN 'h14_17' WHEN local_time >= '10:00:00' THEN 'h10_13'
              WHEN local_time >= '08:00:00' THEN 'h08_09' ELSE 'h00_07' END AS band,
         SUM(round(price * 1000000)::HUGEINT) AS s, COUNT(*) AS n, round(max(price) * 1000000)::HUGEINT AS hi_u
  FROM prices WHERE day IS NOT NULL AND price IS NOT NULL AND local_time IS NOT NULL
  GROUP BY ALL
), v AS (
  SELECT geo_id, year, band, 'MAX' AS stat, (sign(hi_u) * ((abs(hi_u) + 5000) // 10000))::DOUBLE / 100 AS c FROM b
  UNION ALL SELECT geo_id, year, band, 'AVG',
         (sign(s) * ((200 * abs(s) + n * 1000000) // (2 * n * 1000000)))::DOUBLE / 100 FROM b
), x AS (
  SELECT geo_id, stat, max(c) FILTER (WHERE band = 'h18_21') AS peak, max(c) FILTER (WHERE band = 'h14_17') AS valley
  FROM v WHERE year = 2026 GROUP BY geo_id, stat
), g AS (
  SELECT geo_id, stat FROM (SELECT DISTINCT geo_id FROM b), (VALUES ('AVG'), ('MAX')) s(stat)
)
SELECT g.geo_id, g.stat, x.peak, x.valley,
       CASE WHEN x.valley IS NULL OR x.valley = 0 OR x.peak IS NULL THEN NULL
            ELSE round_even(CAST(x.peak AS DECIMAL(20, 2)) * 100 / CAST(x.valley AS DECIMAL(20, 2)), 1)::DOUBLE END AS pct
FROM g LEFT JOIN x USING (geo_id, stat)
