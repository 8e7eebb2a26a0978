-- Shared subqueries: the things that the append-only tables describe, each once.
current_order AS (
    SELECT *, min(load_timestamp) OVER (PARTITION BY order_id) AS placed_at
    FROM order_header
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_timestamp DESC, batch_id DESC) = 1
),
current_line AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.placed_at, i.item_id, i.product_id, i.product_name, i.quantity, i.price
    FROM current_order o JOIN (SELECT DISTINCT * FROM item) i USING (batch_id)
),
addressed_order AS (
    SELECT o.*, a.batch_id IS NOT NULL AS has_address, a.street, a.city, a.country
    FROM current_order o LEFT JOIN (SELECT DISTINCT * FROM shipping_address) a ON a.batch_id = o.batch_id
),
basket AS (SELECT DISTINCT order_id, product_id FROM current_line WHERE product_id IS NOT NULL),
movement AS (SELECT DISTINCT * EXCLUDE (source_file, batch_id, load_timestamp) FROM inventory),
complete_movement AS (
    SELECT * FROM movement
    WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND quantity_change IS NOT NULL AND timestamp IS NOT NULL
),
activity AS (SELECT DISTINCT * EXCLUDE (user_activity_id, source_file, batch_id, load_timestamp) FROM user_activity),
pair AS (
    SELECT DISTINCT user_id, customer_id FROM user_customer_bridge WHERE user_id IS NOT NULL AND customer_id IS NOT NULL
),
user_order AS (SELECT p.user_id, o.* FROM pair p JOIN current_order o USING (customer_id)),
loaded_row AS (
    SELECT 'order' AS table_name, order_id AS row_id, order_date AS day, customer_id AS cluster_key, NULL::VARCHAR AS item_id,
           source_file, batch_id, load_timestamp FROM order_header
    UNION ALL SELECT 'item', item_id, NULL, order_id, item_id, source_file, batch_id, load_timestamp FROM item
    UNION ALL SELECT 'shipping_address', shipping_address_id, NULL, order_id, NULL, source_file, batch_id, load_timestamp
        FROM shipping_address
    UNION ALL SELECT 'inventory', inventory_id, timestamp::DATE, product_id, NULL, source_file, batch_id, load_timestamp
        FROM inventory
    UNION ALL SELECT 'user_activity', user_activity_id, timestamp::DATE, user_id, NULL, source_file, batch_id, load_timestamp
        FROM user_activity
),
archived_object AS (
    SELECT *, coalesce(
        regexp_matches(path, '^(order|item|shipping_address|inventory|user_activity)/')
        AND batch_id IS NOT NULL AND (table_name != 'item' OR item_id IS NOT NULL), false) AS is_sound
    FROM (
        SELECT *, split_part(path, '/', 1) AS table_name, document ->> 'batch_id' AS batch_id,
               CASE WHEN split_part(path, '/', 1) = 'item' THEN document ->> 'item_id' END AS item_id
        FROM (SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS document FROM archive_object)
    )
),
archived_record AS (
    SELECT * FROM archived_object WHERE is_sound
    QUALIFY row_number() OVER (PARTITION BY table_name, batch_id, item_id ORDER BY written_at, content) = 1
)
