-- Stored balance against export plus import per area, day and country (3 places).
WITH c AS (
  SELECT geo_id, day, country,
         SUM(CASE WHEN lower(flow) = 'exportación' THEN round(value_mwh * 1000000)::HUGEINT END) AS ex,
         SUM(CASE WHEN lower(flow) = 'importación' THEN round(value_mwh * 1000000)::HUGEINT END) AS im,
         SUM(CASE WHEN lower(flow) = 'saldo' THEN round(value_mwh * 1000000)::HUGEINT END) AS bal
  FROM exchanges WHERE day IS NOT NULL GROUP BY geo_id, day, country
)
SELECT geo_id, day, country,
       (sign(ex) * ((abs(ex) + 500) // 1000))::DOUBLE / 1000 AS export_mwh,
       (sign(im) * ((abs(im) + 500) // 1000))::DOUBLE / 1000 AS import_mwh,
       (sign(bal) * ((abs(bal) + 500) // 1000))::DOUBLE / 1000 AS balance_mwh,
       (sign(bal - ex - im) * ((abs(bal - ex - im) + 500) // 1000))::DOUBLE / 1000 AS residual,
       CASE WHEN bal IS NULL THEN 'missing_balance'
            WHEN ex IS NULL OR im IS NULL THEN 'missing_flow'
            WHEN abs(bal - ex - im) > 10000 THEN 'mismatch' ELSE 'ok' END AS status
FROM c
