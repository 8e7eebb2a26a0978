SELECT table_name, document ->> (table_name || '_id') AS row_id, document ->> 'source_file' AS source_file, batch_id,
       coalesce(try_cast(document ->> 'load_timestamp' AS TIMESTAMPTZ), TIMESTAMPTZ '2025-03-31 00:00:00Z') AS load_timestamp,
       try_cast(CASE table_name WHEN 'order' THEN document ->> 'total_amount' WHEN 'item' THEN document ->> 'price' END AS DOUBLE)
           AS amount,
       try_cast(CASE table_name WHEN 'item' THEN document ->> 'quantity' WHEN 'inventory' THEN document ->> 'quantity_change' END
           AS BIGINT) AS units,
       CASE WHEN table_name = 'order' THEN date_trunc('day', try_cast(document ->> 'order_date' AS TIMESTAMPTZ))
            WHEN table_name IN ('inventory', 'user_activity') THEN try_cast(document ->> 'timestamp' AS TIMESTAMPTZ) END AS event_time
FROM archived_record a
WHERE NOT EXISTS (
    SELECT 1 FROM loaded_row r
    WHERE r.table_name = a.table_name AND r.batch_id = a.batch_id AND r.item_id IS NOT DISTINCT FROM a.item_id
)
