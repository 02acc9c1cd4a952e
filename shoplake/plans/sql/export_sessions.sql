-- Cleaned PAGE hits under the 33-field session record.
SELECT h.fullVisitorId, h.channelGrouping, h.time, h.country, h.city, h.totalTransactionRevenue, h.transactions,
       h.timeOnSite, h.pageviews, h.sessionQualityDim, h.date, h.visitId, h.type, h.productRefundAmount,
       h.productQuantity, h.productPrice, h.productRevenue, h.productSKU, h.v2ProductName,
       coalesce(list_extract(list_filter(string_split(h.v2ProductCategory, '/'), lambda x: regexp_matches(x, '[^\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), -1), h.v2ProductCategory) AS v2ProductCategory,
       h.productVariant, h.currencyCode, h.itemQuantity, h.itemRevenue, h.transactionRevenue, h.transactionId,
       h.pageTitle, h.searchKeyword, h.pagePathLevel1,
       CASE h.eCommerceAction_type WHEN '0' THEN 'Unknown' WHEN '1' THEN 'Click through of product lists' WHEN '2' THEN 'Product detail views' WHEN '3' THEN 'Add product(s) to cart' WHEN '4' THEN 'Remove product(s) from cart' WHEN '5' THEN 'Check out' WHEN '6' THEN 'Completed purchase' WHEN '7' THEN 'Refund of purchase' WHEN '8' THEN 'Checkout options' ELSE error('unknown eCommerceAction_type: ' || coalesce(h.eCommerceAction_type, 'NULL')) END AS eCommerceAction_type,
       h.eCommerceAction_step, h.eCommerceAction_option,
       h.fullVisitorId || '-' || CAST(h.visitId AS VARCHAR) AS unique_session_id
FROM all_sessions_raw h
WHERE h.type = 'PAGE'
