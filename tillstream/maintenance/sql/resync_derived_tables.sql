WITH moment(is_after, loaded_by) AS (VALUES (false, TIMESTAMPTZ 'infinity'), (true, TIMESTAMPTZ '2025-03-26 00:00:00Z')),
entry AS (
    SELECT is_after, 'current_order' AS derived_table, order_date AS day, status AS label, total_amount AS amount
    FROM order_header JOIN moment ON load_timestamp <= loaded_by
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_after, order_id ORDER BY load_timestamp DESC, batch_id DESC) = 1
    UNION ALL
    SELECT is_after, 'daily_movement', timestamp::DATE, reason, quantity_change FROM (
        SELECT DISTINCT * EXCLUDE (source_file, batch_id, load_timestamp) FROM inventory JOIN moment ON load_timestamp <= loaded_by
    )
)
SELECT derived_table, day, label,
       count(*) FILTER (NOT is_after) AS count_before, count(*) FILTER (is_after) AS count_after,
       coalesce(sum(amount) FILTER (NOT is_after), 0) AS total_before, coalesce(sum(amount) FILTER (is_after), 0) AS total_after
FROM entry
GROUP BY ALL
