SELECT table_name, timestamp::DATE AS event_day, count(*) AS row_count,
       count(*) FILTER (load_timestamp::DATE > timestamp::DATE) AS late_rows, count(*) FILTER (timestamp > load_timestamp) AS future_rows,
       max(load_timestamp::DATE - timestamp::DATE) AS max_days_late, count(DISTINCT load_timestamp::DATE) AS load_days,
       max(load_timestamp) AS last_loaded
FROM (
    SELECT 'inventory' AS table_name, timestamp, load_timestamp FROM inventory
    UNION ALL SELECT 'user_activity', timestamp, load_timestamp FROM user_activity
)
GROUP BY 1, 2
