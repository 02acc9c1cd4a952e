-- PAGE hits and distinct sessions per day and decoded action.
SELECT h.date, CASE h.eCommerceAction_type WHEN '0' THEN 'Unknown' WHEN '1' THEN 'Click through of product lists' WHEN '2' THEN 'Product detail views' WHEN '3' THEN 'Add product(s) to cart' WHEN '4' THEN 'Remove product(s) from cart' WHEN '5' THEN 'Check out' WHEN '6' THEN 'Completed purchase' WHEN '7' THEN 'Refund of purchase' WHEN '8' THEN 'Checkout options' ELSE error('unknown eCommerceAction_type: ' || coalesce(h.eCommerceAction_type, 'NULL')) END AS action, CAST(count(*) AS BIGINT) AS hits,
       CAST(count(DISTINCT h.fullVisitorId || '-' || CAST(h.visitId AS VARCHAR)) AS BIGINT) AS sessions
FROM all_sessions_raw h WHERE h.type = 'PAGE' GROUP BY 1, 2
