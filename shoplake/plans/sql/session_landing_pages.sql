-- Per day and landing page: sessions started there, bounces and bounce rate.
WITH s AS (
  SELECT arg_min(struct_pack(d := date, p := pagePathLevel1), struct_pack(t := time, p := pagePathLevel1)) AS f,
         count(*) AS page_hits
  FROM all_sessions_raw WHERE type = 'PAGE' AND fullVisitorId IS NOT NULL AND visitId IS NOT NULL
  GROUP BY fullVisitorId, visitId)
SELECT f.d AS date, f.p AS landing_page, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE page_hits = 1) AS BIGINT) AS bounces,
       count(*) FILTER (WHERE page_hits = 1) / count(*) AS bounce_rate
FROM s GROUP BY 1, 2
