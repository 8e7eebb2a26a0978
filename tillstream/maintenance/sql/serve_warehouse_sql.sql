WITH stored AS (
    SELECT 0 AS since, table_name, day, load_timestamp FROM loaded_row
    UNION ALL SELECT 0, 'user_customer_bridge', NULL, NULL FROM user_customer_bridge
    UNION ALL SELECT IF(publish_time < TIMESTAMPTZ '2025-04-14 00:00:00Z', 1, 2), table_name, event_day, publish_time
    FROM normalized_row JOIN judged USING (delivery)
), asked AS (
    SELECT stage::INT AS stage,
           unnest(['order', 'item', 'shipping_address', 'inventory', 'user_activity', 'user_customer_bridge']) AS table_name
    FROM range(4) AS stages(stage)
)
SELECT stage, asked.table_name, count(since) AS row_count, count(DISTINCT day) AS event_days, max(load_timestamp) AS last_loaded
FROM asked LEFT JOIN stored ON stored.table_name = asked.table_name AND since <= stage
GROUP BY 1, 2
