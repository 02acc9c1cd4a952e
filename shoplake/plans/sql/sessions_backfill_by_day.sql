-- After the backfill, the day partitions hold every hit once.
SELECT fullVisitorId, visitId, date, time, type, productSKU, date AS day FROM all_sessions_raw
