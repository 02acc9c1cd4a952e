-- The ten SKUs on the most hits, ties by SKU.
SELECT list(struct_pack(value := productSKU, count := c) ORDER BY c DESC, productSKU) AS top
FROM (SELECT productSKU, CAST(count(*) AS BIGINT) AS c FROM all_sessions_raw WHERE productSKU IS NOT NULL
      GROUP BY productSKU ORDER BY c DESC, productSKU LIMIT 10)
