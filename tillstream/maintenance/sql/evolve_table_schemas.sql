WITH appended AS (
    SELECT table_name, publish_time AS load_timestamp, CASE table_name
        WHEN 'order' THEN text
        WHEN 'item' THEN IF(type = 'BOOLEAN', text, NULL)
        ELSE IF(regexp_full_match(text, '-?\d+(\.0)?'), try_cast(text AS BIGINT)::VARCHAR, NULL) END AS new_value
    FROM normalized_row r JOIN judged USING (delivery)
    JOIN (VALUES ('order', 'coupon_code'), ('item', 'items[].gift_wrap'), ('user_activity', 'metadata.app_build'))
        AS added(table_name, path) USING (table_name)
    LEFT JOIN member m ON m.delivery = r.delivery AND m.position = r.emit_seq AND m.path = added.path
)
SELECT table_name, origin, new_value, count(*) AS row_count, min(load_timestamp) AS first_loaded, max(load_timestamp) AS last_loaded
FROM (
    SELECT *, 'appended' AS origin FROM appended
    UNION ALL SELECT table_name, load_timestamp, NULL, 'given' FROM loaded_row WHERE table_name IN ('order', 'item', 'user_activity')
)
GROUP BY 1, 2, 3
