-- The ten SKUs with the largest product revenue, ties by SKU.
SELECT list(struct_pack(value := productSKU, sum := s) ORDER BY s DESC, productSKU) AS top
FROM (SELECT productSKU, CAST(sum(productRevenue) AS BIGINT) AS s FROM all_sessions_raw
      WHERE productSKU IS NOT NULL AND productRevenue IS NOT NULL
      GROUP BY productSKU ORDER BY s DESC, productSKU LIMIT 10)
