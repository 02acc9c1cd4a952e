-- Per day and category leaf of completed-purchase hits: revenue, units, purchasing sessions.
SELECT h.date, coalesce(list_extract(list_filter(string_split(h.v2ProductCategory, '/'), lambda x: regexp_matches(x, '[^\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), -1), h.v2ProductCategory) AS v2ProductCategory,
       CAST(coalesce(sum(h.productRevenue), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(h.productQuantity), 0) AS BIGINT) AS units,
       CAST(count(DISTINCT h.fullVisitorId || '-' || CAST(h.visitId AS VARCHAR)) AS BIGINT) AS sessions
FROM all_sessions_raw h WHERE h.eCommerceAction_type = '6'
GROUP BY 1, 2
