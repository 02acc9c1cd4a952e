-- Per SKU: sorted catalogue rows and sorted distinct transaction ids.
WITH k AS (SELECT SKU FROM products WHERE SKU IS NOT NULL
           UNION SELECT hits_product_productSKU FROM rev_transactions WHERE hits_product_productSKU IS NOT NULL),
pr AS (SELECT SKU, list(struct_pack(name := name, stockLevel := stockLevel, sentimentScore := sentimentScore)
                        ORDER BY name NULLS FIRST, stockLevel NULLS FIRST, sentimentScore NULLS FIRST) AS product_rows
       FROM products GROUP BY SKU),
tx AS (SELECT hits_product_productSKU AS SKU,
              list_sort(list(DISTINCT hits_transaction_transactionId)
                        FILTER (WHERE hits_transaction_transactionId IS NOT NULL)) AS transaction_ids
       FROM rev_transactions GROUP BY hits_product_productSKU)
SELECT k.SKU,
       coalesce(pr.product_rows, CAST([] AS STRUCT(name VARCHAR, stockLevel BIGINT, sentimentScore DOUBLE)[])) AS product_rows,
       coalesce(tx.transaction_ids, CAST([] AS VARCHAR[])) AS transaction_ids
FROM k LEFT JOIN pr ON pr.SKU = k.SKU LEFT JOIN tx ON tx.SKU = k.SKU
