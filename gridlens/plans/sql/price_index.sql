-- Current-year AVG and MAX totals against the 2022 and 2014 totals (half even, 1 place).
WITH m AS (
  SELECT geo_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
         SUM(round(price * 1000000)::HUGEINT) AS s, COUNT(*) AS n,
         round(max(price) * 1000000)::HUGEINT AS hi_u
  FROM prices WHERE day IS NOT NULL AND price IS NOT NULL
  GROUP BY geo_id, year(day), month(day)
), v AS (
  SELECT geo_id, year, 'MAX' AS stat, sign(hi_u) * ((abs(hi_u) + 5000) // 10000) AS c FROM m
  UNION ALL SELECT geo_id, year, 'AVG', sign(s) * ((200 * abs(s) + n * 1000000) // (2 * n * 1000000)) FROM m
), t AS (
  SELECT geo_id, year, stat, (sign(SUM(c)) * ((2 * abs(SUM(c)) + COUNT(c)) // (2 * COUNT(c))))::DOUBLE / 100 AS total
  FROM v GROUP BY geo_id, year, stat
), g AS (
  SELECT DISTINCT geo_id, stat, baseline_year
  FROM (SELECT DISTINCT geo_id FROM m), (VALUES ('AVG'), ('MAX')) s(stat), (VALUES (2022), (2014)) b(baseline_year)
)
SELECT g.geo_id, g.stat, CAST(g.baseline_year AS INTEGER) AS baseline_year,
       c.total AS current_total, b.total AS baseline_total,
       CASE WHEN b.total IS NULL OR b.total = 0 OR c.total IS NULL THEN NULL
            ELSE round_even(CAST(c.total AS DECIMAL(20, 2)) * 100 / CAST(b.total AS DECIMAL(20, 2)), 1)::DOUBLE END AS pct
FROM g
LEFT JOIN t c ON c.geo_id = g.geo_id AND c.stat = g.stat AND c.year = 2026
LEFT JOIN t b ON b.geo_id = g.geo_id AND b.stat = g.stat AND b.year = g.baseline_year
