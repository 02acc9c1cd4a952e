-- For each parseable hit date as a run date: the load day a day earlier, in both text forms.
SELECT DISTINCT date AS run_date,
       strftime(try_strptime(date, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d') AS partition,
       strftime(try_strptime(date, '%Y%m%d') - INTERVAL 1 DAY, '%Y-%m-%d 00:00:00') AS day_start
FROM all_sessions_raw WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
