-- Shared subqueries: every delivery taken apart into JSON members, its outcome, and the accepted events.
delivery AS MATERIALIZED (
    SELECT row_number() OVER () AS delivery, message_id, publish_time, payload,
           CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END END AS event
    FROM (SELECT *, try(decode(payload)) AS text FROM topic_message)
),
event_member AS MATERIALIZED (
    SELECT delivery, m.key, m.value, m.type FROM delivery, json_each(event) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY delivery, m.key)
),
item_element AS MATERIALIZED (
    SELECT delivery, e.key::INT + 1 AS position, e.value, e.type
    FROM (SELECT * FROM event_member WHERE key = 'items' AND type = 'ARRAY') i, json_each(i.value) e
),
nested_object AS MATERIALIZED (
    SELECT delivery, key || '.' AS prefix, 0 AS position, value
    FROM event_member WHERE key IN ('shipping_address', 'metadata') AND type = 'OBJECT'
    UNION ALL SELECT delivery, 'items[].', position, value FROM item_element WHERE type = 'OBJECT'
),
member AS MATERIALIZED (
    SELECT delivery, 0 AS position, key AS path, type, value ->> '$' AS text FROM event_member
    UNION ALL
    SELECT delivery, position, prefix || m.key, m.type, m.value ->> '$' FROM nested_object o, json_each(o.value) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY delivery, prefix, position, m.key)
),
documented_path AS (
    SELECT event_type, prefix, prefix || unnest(string_split(keys, ' ')) AS path, kind
    FROM (VALUES
        ('order', '', 'event_type order_id customer_id status', 'text'), ('order', '', 'order_date', 'time'),
        ('order', '', 'total_amount', 'float'), ('order', '', 'items', 'ARRAY'), ('order', '', 'shipping_address', 'OBJECT'),
        ('order', 'items[].', 'product_id product_name', 'text'), ('order', 'items[].', 'quantity', 'integer'),
        ('order', 'items[].', 'price', 'float'), ('order', 'shipping_address.', 'street city country', 'text'),
        ('inventory', '', 'event_type inventory_id product_id warehouse_id reason', 'text'),
        ('inventory', '', 'quantity_change', 'integer'), ('inventory', '', 'timestamp', 'time'),
        ('user_activity', '', 'event_type user_id activity_type ip_address user_agent', 'text'),
        ('user_activity', '', 'timestamp', 'time'), ('user_activity', '', 'metadata', 'OBJECT'),
        ('user_activity', 'metadata.', 'session_id platform', 'text')
    ) AS shape(event_type, prefix, keys, kind)
),
typed_delivery AS (
    SELECT delivery, text AS event_type FROM member
    WHERE path = 'event_type' AND text IN ('order', 'inventory', 'user_activity')
),
fault AS MATERIALIZED (
    SELECT o.delivery, 'missing_key' AS reason, d.path
    FROM (SELECT delivery, prefix, position FROM nested_object UNION ALL SELECT delivery, '', 0 FROM delivery) o
    JOIN typed_delivery t USING (delivery)
    JOIN documented_path d USING (event_type, prefix)
    ANTI JOIN member m ON m.delivery = o.delivery AND m.position = o.position AND m.path = d.path
    UNION ALL
    SELECT delivery, 'bad_type', path
    FROM member JOIN typed_delivery USING (delivery) JOIN documented_path USING (event_type, path)
    WHERE NOT CASE
        WHEN kind IN ('ARRAY', 'OBJECT') THEN type = kind
        WHEN kind = 'text' OR type = 'NULL' THEN true
        WHEN kind = 'integer' THEN regexp_full_match(text, '-?\d+(\.0)?') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN kind = 'float' THEN regexp_full_match(text, '-?\d+(\.\d+)?([eE][+-]?\d+)?') AND isfinite(try_cast(text AS DOUBLE))
        ELSE regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
            AND try_cast(text AS TIMESTAMPTZ) IS NOT NULL
    END
    UNION ALL
    SELECT delivery, 'bad_type', 'items[]' FROM item_element JOIN typed_delivery USING (delivery)
    WHERE event_type = 'order' AND type != 'OBJECT'
),
judged AS MATERIALIZED (
    SELECT d.* EXCLUDE (event), t.event_type, f.fields,
           CASE WHEN event IS NULL THEN 'malformed' WHEN t.event_type IS NULL THEN 'ignored'
                ELSE coalesce(f.reason, 'accepted') END AS outcome
    FROM delivery d
    LEFT JOIN typed_delivery t USING (delivery)
    LEFT JOIN (
        SELECT delivery, reason, string_agg(DISTINCT path, ',' ORDER BY path) AS fields FROM fault GROUP BY delivery, reason
        QUALIFY reason = max(reason) OVER (PARTITION BY delivery)
    ) f USING (delivery)
),
accepted_object AS MATERIALIZED (
    SELECT delivery, message_id, publish_time, event_type, position, map(list(path), list(text)) AS v
    FROM judged JOIN member USING (delivery) WHERE outcome = 'accepted'
    GROUP BY delivery, message_id, publish_time, event_type, position
),
order_event AS (
    SELECT delivery, message_id, publish_time, v['order_id'] AS order_id, v['customer_id'] AS customer_id,
           try_cast(v['order_date'] AS TIMESTAMPTZ)::DATE AS order_date, v['status'] AS status,
           try_cast(v['total_amount'] AS DOUBLE) AS total_amount, v['shipping_address.street'] AS street,
           v['shipping_address.city'] AS city, v['shipping_address.country'] AS country
    FROM accepted_object WHERE event_type = 'order' AND position = 0
),
item_event AS (
    SELECT delivery, position, v['items[].product_id'] AS product_id, v['items[].product_name'] AS product_name,
           try_cast(v['items[].quantity'] AS BIGINT) AS quantity, try_cast(v['items[].price'] AS DOUBLE) AS price
    FROM accepted_object WHERE event_type = 'order' AND position > 0
),
stock_event AS (
    SELECT delivery, message_id, publish_time, v['inventory_id'] AS inventory_id, v['product_id'] AS product_id,
           v['warehouse_id'] AS warehouse_id, try_cast(v['quantity_change'] AS BIGINT) AS quantity_change,
           v['reason'] AS reason, try_cast(v['timestamp'] AS TIMESTAMPTZ) AS timestamp
    FROM accepted_object WHERE event_type = 'inventory' AND position = 0
),
activity_event AS (
    SELECT delivery, message_id, publish_time, v['user_id'] AS user_id, v['activity_type'] AS activity_type,
           v['ip_address'] AS ip_address, v['user_agent'] AS user_agent, try_cast(v['timestamp'] AS TIMESTAMPTZ) AS timestamp,
           v['metadata.session_id'] AS session_id, v['metadata.platform'] AS platform
    FROM accepted_object WHERE event_type = 'user_activity' AND position = 0
),
activity_message AS (SELECT DISTINCT * EXCLUDE (delivery) FROM activity_event WHERE timestamp IS NOT NULL),
newest_order_event AS (
    SELECT * FROM order_event WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY publish_time DESC, message_id DESC) = 1
),
new_movement AS (SELECT * EXCLUDE (delivery, message_id, publish_time) FROM stock_event EXCEPT SELECT * FROM movement),
normalized_row AS (
    SELECT delivery, 'order' AS table_name, 0 AS emit_seq, order_id AS entity_id, order_date AS event_day,
           NULL::VARCHAR AS product_id, total_amount AS amount, NULL::BIGINT AS units FROM order_event
    UNION ALL SELECT delivery, 'item', position, order_id, NULL, product_id, price, quantity
        FROM item_event JOIN order_event USING (delivery)
    UNION ALL SELECT delivery, 'shipping_address', 1 + (SELECT count(*) FROM item_event i WHERE i.delivery = o.delivery),
        order_id, NULL, NULL, NULL, NULL FROM order_event o
    UNION ALL SELECT delivery, 'inventory', 0, inventory_id, timestamp::DATE, product_id, NULL, quantity_change FROM stock_event
    UNION ALL SELECT delivery, 'user_activity', 0, user_id, timestamp::DATE, NULL, NULL, NULL FROM activity_event
)
