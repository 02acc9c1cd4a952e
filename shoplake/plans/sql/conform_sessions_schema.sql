-- Raw hits in the 33-field schema; the missing session id is NULL.
SELECT *, CAST(NULL AS VARCHAR) AS unique_session_id FROM all_sessions_raw
