-- Per day: sessions, sessions reaching each funnel step, and conversion rates.
WITH s AS (
  SELECT date, fullVisitorId || '-' || CAST(visitId AS VARCHAR) AS sid,
         bool_or(eCommerceAction_type = '2') AS detail, bool_or(eCommerceAction_type = '3') AS cart,
         bool_or(eCommerceAction_type = '5') AS checkout, bool_or(eCommerceAction_type = '6') AS purchase
  FROM all_sessions_raw WHERE fullVisitorId IS NOT NULL AND visitId IS NOT NULL GROUP BY 1, 2),
d AS (
  SELECT date, CAST(count(*) AS BIGINT) AS sessions,
         CAST(count(*) FILTER (WHERE detail) AS BIGINT) AS detail_sessions,
         CAST(count(*) FILTER (WHERE cart) AS BIGINT) AS cart_sessions,
         CAST(count(*) FILTER (WHERE checkout) AS BIGINT) AS checkout_sessions,
         CAST(count(*) FILTER (WHERE purchase) AS BIGINT) AS purchase_sessions,
         count(*) FILTER (WHERE detail AND cart) AS detail_and_cart,
         count(*) FILTER (WHERE cart AND checkout) AS cart_and_checkout,
         count(*) FILTER (WHERE checkout AND purchase) AS checkout_and_purchase
  FROM s GROUP BY date)
SELECT * EXCLUDE (detail_and_cart, cart_and_checkout, checkout_and_purchase),
       CASE WHEN detail_sessions > 0 THEN detail_and_cart / detail_sessions END AS detail_to_cart,
       CASE WHEN cart_sessions > 0 THEN cart_and_checkout / cart_sessions END AS cart_to_checkout,
       CASE WHEN checkout_sessions > 0 THEN checkout_and_purchase / checkout_sessions END AS checkout_to_purchase,
       CASE WHEN sessions > 0 THEN purchase_sessions / sessions END AS session_conversion
FROM d
