-- Annual export, import and balance per area and country with ranks.
WITH f AS (
  SELECT geo_id, CAST(year(day) AS INTEGER) AS year, country,
         COALESCE(SUM(CASE WHEN lower(flow) = 'exportación' THEN round(value_mwh * 1000000)::HUGEINT END), 0) AS ex,
         COALESCE(SUM(CASE WHEN lower(flow) = 'importación' THEN round(value_mwh * 1000000)::HUGEINT END), 0) AS im,
         COALESCE(SUM(CASE WHEN lower(flow) = 'saldo' THEN round(value_mwh * 1000000)::HUGEINT END), 0) AS bal
  FROM exchanges WHERE day IS NOT NULL
  GROUP BY geo_id, year(day), country
)
SELECT geo_id, year, country,
       (sign(ex) * ((abs(ex) + 5000) // 10000))::DOUBLE / 100 AS export_mwh,
       (sign(im) * ((abs(im) + 5000) // 10000))::DOUBLE / 100 AS import_mwh,
       (sign(bal) * ((abs(bal) + 5000) // 10000))::DOUBLE / 100 AS balance_mwh,
       CAST(row_number() OVER (PARTITION BY geo_id, year ORDER BY ex ASC, country ASC NULLS LAST) AS INTEGER) AS rank_export,
       CAST(row_number() OVER (PARTITION BY geo_id, year ORDER BY im DESC, country ASC NULLS LAST) AS INTEGER) AS rank_import
FROM f
