-- Stored daily total against the sum of sources and of their shares.
WITH c AS (
  SELECT geo_id, day,
         SUM(CASE WHEN lower(source) = 'generación total' THEN round(value_mwh * 1000000)::HUGEINT END) AS rep,
         SUM(CASE WHEN lower(source) <> 'generación total' THEN round(value_mwh * 1000000)::HUGEINT END) AS src,
         SUM(CASE WHEN lower(source) <> 'generación total' THEN round(share * 100000000)::HUGEINT END) AS sh
  FROM generation WHERE day IS NOT NULL AND source IS NOT NULL
  GROUP BY geo_id, day
)
SELECT geo_id, day,
       (sign(rep) * ((abs(rep) + 500) // 1000))::DOUBLE / 1000 AS total_reported,
       (sign(src) * ((abs(src) + 500) // 1000))::DOUBLE / 1000 AS sources_sum,
       (sign(rep - src) * ((abs(rep - src) + 500) // 1000))::DOUBLE / 1000 AS difference,
       (sign(sh) * ((abs(sh) + 50) // 100))::DOUBLE / 1000000 AS share_sum
FROM c
