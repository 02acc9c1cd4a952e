-- Catalogue rows as one sorted array per category that PAGE hits name their SKUs under.
WITH named AS (
    SELECT DISTINCT h.productSKU AS SKU, coalesce(list_extract(list_filter(string_split(h.v2ProductCategory, '/'), lambda x: regexp_matches(x, '[^\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), -1), h.v2ProductCategory) AS category
    FROM all_sessions_raw h WHERE h.type = 'PAGE' AND h.productSKU IS NOT NULL AND h.v2ProductCategory IS NOT NULL)
SELECT category, list({'SKU': p.SKU, 'name': p.name, 'stockLevel': p.stockLevel, 'sentimentScore': p.sentimentScore}
                      ORDER BY p.SKU NULLS FIRST, p.name NULLS FIRST, p.stockLevel NULLS FIRST, p.sentimentScore NULLS FIRST) AS catalogue,
       CAST(count(*) AS INTEGER) AS product_count
FROM products p LEFT JOIN named n ON n.SKU = p.SKU
GROUP BY category
