-- Per day and channel: sessions, mean session pageviews and time on site, purchasing sessions.
WITH s AS (
  SELECT date, channelGrouping, max(pageviews) AS pageviews, max(timeOnSite) AS timeOnSite,
         bool_or(eCommerceAction_type = '6') AS purchased
  FROM all_sessions_raw WHERE fullVisitorId IS NOT NULL AND visitId IS NOT NULL
  GROUP BY date, channelGrouping, fullVisitorId, visitId)
SELECT date, channelGrouping, CAST(count(*) AS BIGINT) AS sessions, avg(pageviews) AS mean_pageviews,
       avg(timeOnSite) AS mean_time_on_site, CAST(count(*) FILTER (WHERE purchased) AS BIGINT) AS purchasing_sessions
FROM s GROUP BY date, channelGrouping
