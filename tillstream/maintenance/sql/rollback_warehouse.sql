SELECT table_name, day AS partition_day, count(*) FILTER (kept) AS rows_kept, count(*) FILTER (NOT kept) AS rows_removed,
       max(load_timestamp) FILTER (kept) AS last_loaded
FROM (SELECT *, load_timestamp <= TIMESTAMPTZ '2025-03-26 00:00:00Z' AS kept FROM loaded_row)
GROUP BY table_name, day
