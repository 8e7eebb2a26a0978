WITH listed AS (SELECT customer_id FROM order_header WHERE status = 'cancelled' AND customer_id IS NOT NULL),
given AS (
    SELECT 'table' AS store, 'order' AS table_name, batch_id, order_id, customer_id, customer_id AS value FROM order_header
    UNION ALL SELECT 'table', 'shipping_address', batch_id, order_id, NULL, street FROM shipping_address
    UNION ALL SELECT 'table', 'user_activity', NULL, NULL, NULL, user_id FROM user_activity
    UNION ALL SELECT 'table', 'user_customer_bridge', NULL, NULL, customer_id, user_id FROM user_customer_bridge
    UNION ALL SELECT 'archive', table_name, batch_id, document ->> 'order_id', document ->> 'customer_id',
        document ->> CASE table_name WHEN 'order' THEN 'customer_id' WHEN 'shipping_address' THEN 'street' ELSE 'user_id' END
    FROM archived_object WHERE is_sound AND table_name IN ('order', 'shipping_address', 'user_activity')
),
header AS (SELECT * FROM given WHERE table_name = 'order' AND customer_id IN (FROM listed)),
own_user AS (SELECT user_id FROM pair GROUP BY user_id HAVING bool_and(customer_id IN (FROM listed))),
marked AS (
    SELECT *, coalesce(CASE table_name
        WHEN 'shipping_address' THEN batch_id IN (SELECT batch_id FROM header) OR order_id IN (SELECT order_id FROM header)
        WHEN 'user_activity' THEN value IN (FROM own_user)
        ELSE customer_id IN (FROM listed) END, false) AS is_matched
    FROM given
)
SELECT store, table_name, count(is_matched) AS rows_before, count(*) FILTER (is_matched) AS rows_matched,
       count(is_matched) FILTER (NOT is_matched OR table_name IN ('order', 'shipping_address')) AS rows_after,
       count(DISTINCT value) FILTER (NOT is_matched) AS values_left
FROM (
    SELECT unnest(['table', 'archive']) AS store, table_name
    FROM (SELECT unnest(['order', 'shipping_address', 'user_activity']) AS table_name)
    UNION ALL SELECT 'table', 'user_customer_bridge'
) LEFT JOIN marked USING (store, table_name)
GROUP BY store, table_name
