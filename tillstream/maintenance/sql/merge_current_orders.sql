SELECT order_id, customer_id, order_date, status, total_amount, updated_at,
       CASE WHEN is_stored THEN 'kept' WHEN count(*) OVER (PARTITION BY order_id) = 2 THEN 'updated' ELSE 'inserted' END AS action
FROM (
    SELECT *, load_timestamp AS updated_at, true AS is_stored FROM current_order
    UNION ALL BY NAME SELECT *, publish_time AS updated_at, false AS is_stored FROM newest_order_event
)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, is_stored DESC) = 1
