-- The shop's reports: their columns and numbers of rows.
WITH page_hits AS (SELECT * FROM all_sessions_raw WHERE type = 'PAGE'),
actions AS (SELECT * FROM (VALUES ('2', 'viewed'), ('6', 'bought')) AS a(code, action)),
sku_actions AS (SELECT DISTINCT action, productSKU FROM page_hits JOIN actions ON code = eCommerceAction_type),
unlisted AS (SELECT action, productSKU FROM sku_actions LEFT JOIN products ON productSKU = SKU WHERE SKU IS NULL)
SELECT 1 AS position, 'page_hits' AS report,
       (SELECT list(column_name ORDER BY column_index) FROM duckdb_columns() WHERE table_name = 'all_sessions_raw') AS column_names,
       (SELECT count(*) FROM page_hits) AS row_count
UNION ALL SELECT 2, 'actions', ['code', 'action'], 2
UNION ALL SELECT 3, 'sku_actions', ['action', 'productSKU'], (SELECT count(*) FROM sku_actions)
UNION ALL SELECT 4, 'unlisted', ['action', 'productSKU'], (SELECT count(*) FROM unlisted)
