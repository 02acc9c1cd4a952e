-- A full scan answers exactly as the native table.
SELECT * FROM all_sessions_raw
