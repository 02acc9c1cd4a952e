-- PAGE-hit SKUs with no exact catalogue row; whether a trimmed match exists.
WITH c AS (
  SELECT productSKU, CAST(count(*) AS BIGINT) AS hits FROM all_sessions_raw
  WHERE type = 'PAGE' AND productSKU IS NOT NULL GROUP BY productSKU),
t AS (SELECT DISTINCT regexp_replace(SKU, '^\s+|\s+$', '', 'g') AS s FROM products)
SELECT c.productSKU, c.hits,
       regexp_replace(c.productSKU, '^\s+|\s+$', '', 'g') IN (SELECT s FROM t) AS trimmed_match
FROM c WHERE c.productSKU NOT IN (SELECT SKU FROM products WHERE SKU IS NOT NULL)
