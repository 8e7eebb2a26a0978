WITH instant AS (
    SELECT product_id, warehouse_id, timestamp, count(*) FILTER (reason = 'sale') AS sales, sum(quantity_change) AS change,
           sum(sum(quantity_change)) OVER (PARTITION BY product_id, warehouse_id ORDER BY timestamp) AS balance
    FROM complete_movement GROUP BY 1, 2, 3
), stockout AS (
    SELECT product_id, warehouse_id, timestamp AS started_at,
           (SELECT min(timestamp) FROM instant e
            WHERE e.product_id = s.product_id AND e.warehouse_id = s.warehouse_id AND e.timestamp > s.timestamp AND e.balance > 0) AS ended_at
    FROM instant s WHERE balance <= 0 AND balance - change > 0
)
SELECT product_id, warehouse_id, started_at, ended_at, min(balance)::BIGINT AS lowest_balance,
       coalesce(sum(sales) FILTER (timestamp > started_at), 0)::BIGINT AS sales_while_out
FROM stockout JOIN instant USING (product_id, warehouse_id)
WHERE timestamp >= started_at AND (ended_at IS NULL OR timestamp < ended_at)
GROUP BY 1, 2, 3, 4
