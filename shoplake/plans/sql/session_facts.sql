-- PAGE hits with category leaf, left-joined to every catalogue row of their SKU.
SELECT h.fullVisitorId, h.country, h.city, h.date, h.visitId, h.productQuantity, h.productSKU, h.v2ProductName,
       coalesce(list_extract(list_filter(string_split(h.v2ProductCategory, '/'), lambda x: regexp_matches(x, '[^\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), -1), h.v2ProductCategory) AS v2ProductCategory,
       p.stockLevel, p.sentimentScore
FROM all_sessions_raw h LEFT JOIN products p ON h.productSKU = p.SKU
WHERE h.type = 'PAGE'
