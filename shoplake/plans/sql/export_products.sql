-- The catalogue with 32-bit integers and floats, as the Avro file holds it.
SELECT SKU, name, CAST(orderedQuantiy AS INTEGER) AS orderedQuantiy, CAST(stockLevel AS INTEGER) AS stockLevel,
       CAST(restockingLeadTime AS INTEGER) AS restockingLeadTime, CAST(sentimentScore AS FLOAT) AS sentimentScore,
       CAST(sentimentMagnitude AS FLOAT) AS sentimentMagnitude
FROM products
