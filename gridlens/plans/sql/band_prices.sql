-- Year-by-band price matrix with AVG, MAX and MIN rows.
WITH b AS (
  SELECT geo_id, CAST(year(day) AS INTEGER) AS year,
         CASE WHEN local_time >= '22:00:00' THEN 'h22_23' WHEN local_time >= '18:00:00' THEN 'h18_21'
              WHEN local_time >= '14:00:00' THEN 'h14_17' WHEN local_time >= '10:00:00' THEN 'h10_13'
              WHEN local_time >= '08:00:00' THEN 'h08_09' ELSE 'h00_07' END AS band,
         SUM(round(price * 1000000)::HUGEINT) AS s, COUNT(*) AS n,
         round(min(price) * 1000000)::HUGEINT AS lo_u, round(max(price) * 1000000)::HUGEINT AS hi_u
  FROM prices WHERE day IS NOT NULL AND price IS NOT NULL AND local_time IS NOT NULL
  GROUP BY ALL
), v AS (
  SELECT geo_id, year, band, 'MIN' AS stat, sign(lo_u) * ((abs(lo_u) + 5000) // 10000) AS c FROM b
  UNION ALL SELECT geo_id, year, band, 'MAX', sign(hi_u) * ((abs(hi_u) + 5000) // 10000) FROM b
  UNION ALL SELECT geo_id, year, band, 'AVG', sign(s) * ((200 * abs(s) + n * 1000000) // (2 * n * 1000000)) FROM b
), x AS (
  SELECT geo_id, year, stat,
         max(c) FILTER (WHERE band = 'h00_07') AS h00_07, max(c) FILTER (WHERE band = 'h08_09') AS h08_09,
         max(c) FILTER (WHERE band = 'h10_13') AS h10_13, max(c) FILTER (WHERE band = 'h14_17') AS h14_17,
         max(c) FILTER (WHERE band = 'h18_21') AS h18_21, max(c) FILTER (WHERE band = 'h22_23') AS h22_23
  FROM v GROUP BY geo_id, year, stat
)
SELECT geo_id,
       CAST(row_number() OVER (PARTITION BY geo_id ORDER BY year,
            CASE stat WHEN 'AVG' THEN 0 WHEN 'MAX' THEN 1 ELSE 2 END) AS INTEGER) AS id,
       year, stat, h00_07::DOUBLE / 100 AS h00_07, h08_09::DOUBLE / 100 AS h08_09, h10_13::DOUBLE / 100 AS h10_13,
       h14_17::DOUBLE / 100 AS h14_17, h18_21::DOUBLE / 100 AS h18_21, h22_23::DOUBLE / 100 AS h22_23
FROM x
