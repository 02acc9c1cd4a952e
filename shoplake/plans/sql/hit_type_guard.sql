-- Hits per hit class; an unknown type fails.
SELECT CASE WHEN type IS NULL THEN 'missing' WHEN type = 'PAGE' THEN 'page view' WHEN type = 'EVENT' THEN 'event'
            WHEN type = 'TRANSACTION' THEN 'transaction' WHEN type = 'ITEM' THEN 'item' WHEN type = 'SOCIAL' THEN 'social'
            WHEN type = 'EXCEPTION' THEN 'exception' WHEN type = 'APPVIEW' THEN 'app view'
            ELSE error('Found unexpected value: ' || type) END AS hit_class,
       CAST(count(*) AS BIGINT) AS hits
FROM all_sessions_raw GROUP BY 1
