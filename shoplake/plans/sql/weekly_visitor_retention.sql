-- Visitors per week of their first hit and week of a later one.
WITH dated AS (
    SELECT DISTINCT fullVisitorId, CAST(date_trunc('week', try_strptime(date, '%Y%m%d')) AS DATE) AS week
    FROM all_sessions_raw
    WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL),
placed AS (SELECT *, min(week) OVER (PARTITION BY fullVisitorId) AS cohort_week FROM dated)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, count(*) AS visitors,
       any_value(size) AS cohort_size, count(*) / any_value(size) AS retention
FROM placed JOIN (SELECT cohort_week, count(DISTINCT fullVisitorId) AS size FROM placed GROUP BY 1) USING (cohort_week)
GROUP BY 1, 2
