-- Per category leaf of the fact rows: rows, matched rows, mean sentiment, least stock.
WITH f AS (
  SELECT coalesce(list_extract(list_filter(string_split(h.v2ProductCategory, '/'), lambda x: regexp_matches(x, '[^\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), -1), h.v2ProductCategory) AS v2ProductCategory, p.SKU IS NOT NULL AS matched, p.stockLevel, p.sentimentScore
  FROM all_sessions_raw h LEFT JOIN products p ON h.productSKU = p.SKU
  WHERE h.type = 'PAGE')
SELECT v2ProductCategory, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(count(*) FILTER (WHERE matched) AS BIGINT) AS matched_rows,
       avg(sentimentScore) AS mean_sentiment, min(stockLevel) AS min_stock
FROM f GROUP BY v2ProductCategory
