-- The latest hit day, loaded whole into its partition.
SELECT *, date AS day FROM all_sessions_raw
WHERE date = (SELECT max(date) FROM all_sessions_raw WHERE regexp_full_match(date, '[0-9]{8}')
              AND try_strptime(date, '%Y%m%d') IS NOT NULL)
