WITH applied AS (
    SELECT e.* FROM stock_event e
    SEMI JOIN new_movement n ON n.inventory_id IS NOT DISTINCT FROM e.inventory_id AND n.product_id = e.product_id
        AND n.warehouse_id = e.warehouse_id AND n.quantity_change = e.quantity_change
        AND n.reason IS NOT DISTINCT FROM e.reason AND n.timestamp IS NOT DISTINCT FROM e.timestamp
    QUALIFY row_number() OVER (
        PARTITION BY inventory_id, product_id, warehouse_id, quantity_change, reason, timestamp ORDER BY publish_time, message_id) = 1
), balance AS (
    SELECT *, (coalesce(opening, 0)
        + sum(quantity_change) OVER (PARTITION BY product_id, warehouse_id ORDER BY publish_time, message_id))::BIGINT AS balance_after
    FROM applied
    LEFT JOIN (SELECT product_id, warehouse_id, sum(quantity_change) AS opening FROM movement GROUP BY 1, 2) USING (product_id, warehouse_id)
)
SELECT message_id, publish_time, product_id, warehouse_id, balance_after - quantity_change AS balance_before, balance_after
FROM balance WHERE balance_before >= 5 AND balance_after < 5
