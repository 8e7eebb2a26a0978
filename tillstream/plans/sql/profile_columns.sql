WITH cell AS (
    SELECT 'order' AS table_name, load_timestamp, key, value FROM order_header t, json_each(to_json(t))
    UNION ALL SELECT 'item', load_timestamp, key, value FROM item t, json_each(to_json(t))
    UNION ALL SELECT 'shipping_address', load_timestamp, key, value FROM shipping_address t, json_each(to_json(t))
    UNION ALL SELECT 'inventory', load_timestamp, key, value FROM inventory t, json_each(to_json(t))
    UNION ALL SELECT 'user_activity', load_timestamp, key, value FROM user_activity t, json_each(to_json(t))
), measured AS (
    SELECT *, CASE WHEN json_type(value) = 'VARCHAR' AND key NOT IN ('order_date', 'timestamp') THEN length(value ->> '$') END AS size
    FROM cell WHERE key NOT IN ('source_file', 'batch_id', 'load_timestamp')
)
SELECT table_name, load_timestamp::DATE AS load_day, count(*) AS row_count, key AS column_name,
       count(*) FILTER ((value ->> '$') IS NULL) AS null_rows, count(*) FILTER (size = 0) AS empty_rows, max(size)::INTEGER AS max_length
FROM measured GROUP BY ALL
