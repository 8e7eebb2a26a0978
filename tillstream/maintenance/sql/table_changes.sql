SELECT table_name, row_id,
       row_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM loaded_row old
           WHERE old.table_name = r.table_name AND old.row_id = r.row_id AND old.load_timestamp <= TIMESTAMPTZ '2025-03-25 00:00:00Z'
       ) AS is_new_key,
       source_file, batch_id, load_timestamp
FROM loaded_row r
WHERE load_timestamp > TIMESTAMPTZ '2025-03-25 00:00:00Z' AND load_timestamp <= TIMESTAMPTZ '2025-03-29 00:00:00Z'
