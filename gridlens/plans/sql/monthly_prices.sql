-- Year-by-month price matrix: MIN, MAX and AVG rows with a yearly total.
WITH m AS (
  SELECT geo_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
         SUM(round(price * 1000000)::HUGEINT) AS s, COUNT(*) AS n,
         round(min(price) * 1000000)::HUGEINT AS lo_u, round(max(price) * 1000000)::HUGEINT AS hi_u
  FROM prices WHERE day IS NOT NULL AND price IS NOT NULL
  GROUP BY geo_id, year(day), month(day)
), v AS (
  SELECT geo_id, year, month, 'MIN' AS stat, sign(lo_u) * ((abs(lo_u) + 5000) // 10000) AS c FROM m
  UNION ALL SELECT geo_id, year, month, 'MAX', sign(hi_u) * ((abs(hi_u) + 5000) // 10000) FROM m
  UNION ALL SELECT geo_id, year, month, 'AVG', sign(s) * ((200 * abs(s) + n * 1000000) // (2 * n * 1000000)) FROM m
), x AS (
  SELECT geo_id, year, stat,
         max(c) FILTER (WHERE month = 1) AS jan, max(c) FILTER (WHERE month = 2) AS feb,
         max(c) FILTER (WHERE month = 3) AS mar, max(c) FILTER (WHERE month = 4) AS apr,
         max(c) FILTER (WHERE month = 5) AS may, max(c) FILTER (WHERE month = 6) AS jun,
         max(c) FILTER (WHERE month = 7) AS jul, max(c) FILTER (WHERE month = 8) AS aug,
         max(c) FILTER (WHERE month = 9) AS sep, max(c) FILTER (WHERE month = 10) AS oct,
         max(c) FILTER (WHERE month = 11) AS nov, max(c) FILTER (WHERE month = 12) AS dec,
         CASE WHEN stat = 'MIN' THEN min(c)
              ELSE sign(SUM(c)) * ((2 * abs(SUM(c)) + COUNT(c)) // (2 * COUNT(c))) END AS total
  FROM v GROUP BY geo_id, year, stat
)
SELECT geo_id,
       CAST(row_number() OVER (PARTITION BY geo_id ORDER BY year,
            CASE stat WHEN 'MIN' THEN 0 WHEN 'MAX' THEN 1 ELSE 2 END) AS INTEGER) AS id,
       year, stat,
       jan::DOUBLE / 100 AS jan, feb::DOUBLE / 100 AS feb, mar::DOUBLE / 100 AS mar, apr::DOUBLE / 100 AS apr,
       may::DOUBLE / 100 AS may, jun::DOUBLE / 100 AS jun, jul::DOUBLE / 100 AS jul, aug::DOUBLE / 100 AS aug,
       sep::DOUBLE / 100 AS sep, oct::DOUBLE / 100 AS oct, nov::DOUBLE / 100 AS nov, dec::DOUBLE / 100 AS dec,
       total::DOUBLE / 100 AS total
FROM x
