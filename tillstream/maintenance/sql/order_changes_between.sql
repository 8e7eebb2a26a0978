WITH state AS (
    SELECT * FROM order_header JOIN (VALUES ('old', TIMESTAMPTZ '2025-03-24 00:00:00Z'), ('new', TIMESTAMPTZ '2025-03-31 00:00:00Z'))
        AS snapshot(side, moment) ON load_timestamp <= moment
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY side, order_id ORDER BY load_timestamp DESC, batch_id DESC) = 1
)
SELECT n.order_id, CASE WHEN o.side IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       CASE WHEN o.side IS NOT NULL THEN concat_ws(',',
           CASE WHEN o.customer_id IS DISTINCT FROM n.customer_id THEN 'customer_id' END,
           CASE WHEN o.order_date IS DISTINCT FROM n.order_date THEN 'order_date' END,
           CASE WHEN o.status IS DISTINCT FROM n.status THEN 'status' END,
           CASE WHEN o.total_amount IS DISTINCT FROM n.total_amount THEN 'total_amount' END) END AS changed_columns,
       o.status AS old_status, n.status AS new_status, o.total_amount AS old_total, n.total_amount AS new_total
FROM state n LEFT JOIN state o ON o.order_id = n.order_id AND o.side = 'old'
WHERE n.side = 'new' AND changed_columns IS DISTINCT FROM ''
