WITH stored AS (SELECT table_name, batch_id, item_id, min(load_timestamp) AS loaded FROM loaded_row GROUP BY ALL)
SELECT coalesce(s.table_name, a.table_name) AS table_name, coalesce(loaded, written_at)::DATE AS day,
       CASE WHEN loaded IS NULL THEN 'archive_only' WHEN written_at IS NULL THEN 'warehouse_only' ELSE 'both' END AS state,
       count(*) AS records
FROM stored s FULL JOIN archived_record a
    ON s.table_name = a.table_name AND s.batch_id = a.batch_id AND s.item_id IS NOT DISTINCT FROM a.item_id
GROUP BY 1, 2, 3
UNION ALL
SELECT NULL, written_at::DATE, 'damaged', count(*) FROM archived_object WHERE NOT is_sound GROUP BY 2
