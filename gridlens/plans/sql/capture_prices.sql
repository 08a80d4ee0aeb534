WITH spot AS (
  SELECT geo_id, day, avg(price) AS price FROM prices
  WHERE day IS NOT NULL AND price IS NOT NULL AND lower(trim(series)) = 'spot' GROUP BY ALL
), market AS (
  SELECT geo_id, year(day) AS year, avg(price) AS market_price FROM spot GROUP BY ALL
), sold AS (
  SELECT g.geo_id, year(g.day) AS year, source, sum(value_mwh::DECIMAL(38,12))::DOUBLE AS output_mwh,
         sum(value_mwh * price) AS value_eur
  FROM generation g JOIN spot USING (geo_id, day)
  WHERE value_mwh IS NOT NULL AND lower(source) <> 'generación total' GROUP BY ALL
)
SELECT geo_id, year::INTEGER AS year, source, output_mwh, value_eur,
       value_eur / nullif(output_mwh, 0) AS capture_price, market_price,
       100 * value_eur / nullif(output_mwh, 0) / nullif(market_price, 0) AS capture_rate
FROM sold JOIN market USING (geo_id, year)
