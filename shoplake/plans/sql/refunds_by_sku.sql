-- Per SKU with refunds: refunded lines and amount, revenue and refund ratio.
SELECT SKU, refund_lines, refunded, revenue,
       CASE WHEN revenue <> 0 THEN CAST(refunded AS DOUBLE) / revenue END AS refund_ratio
FROM (SELECT hits_product_productSKU AS SKU, CAST(count(hits_product_productRefundAmount) AS BIGINT) AS refund_lines,
             CAST(sum(hits_product_productRefundAmount) AS BIGINT) AS refunded,
             CAST(coalesce(sum(hits_product_productRevenue), 0) AS BIGINT) AS revenue
      FROM (SELECT DISTINCT * FROM rev_transactions) WHERE hits_product_productSKU IS NOT NULL
      GROUP BY hits_product_productSKU)
WHERE refund_lines > 0
