-- Type, rows, NULLs and exact distinct non-NULL values per column of events.
SELECT 'event_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(event_id) AS null_count, count(DISTINCT event_id) AS distinct_count FROM events
UNION ALL SELECT 'ts', 'timestamp_ntz', count(*), count(*) - count(ts), count(DISTINCT ts) FROM events
UNION ALL SELECT 'user_id', 'bigint', count(*), count(*) - count(user_id), count(DISTINCT user_id) FROM events
UNION ALL SELECT 'event_type', 'string', count(*), count(*) - count(event_type), count(DISTINCT event_type) FROM events
UNION ALL SELECT 'value', 'double', count(*), count(*) - count(value), count(DISTINCT value) FROM events
UNION ALL SELECT 'props', 'string', count(*), count(*) - count(props), count(DISTINCT props) FROM events
