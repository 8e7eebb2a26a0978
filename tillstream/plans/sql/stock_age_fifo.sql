WITH past AS (SELECT * FROM complete_movement WHERE timestamp < TIMESTAMPTZ '2025-03-31 00:00:00Z'),
receipt AS (
    SELECT product_id, warehouse_id, timestamp::DATE AS received_on, sum(quantity_change)::BIGINT AS units_received
    FROM past WHERE quantity_change > 0 GROUP BY 1, 2, 3
)
SELECT *, least(units_received, (
           SELECT sum(quantity_change) FROM past m
           WHERE m.product_id = r.product_id AND m.warehouse_id = r.warehouse_id
             AND (quantity_change < 0 OR m.timestamp::DATE <= received_on)
       ))::BIGINT AS units_left,
       DATE '2025-03-31' - received_on AS age_days
FROM receipt r WHERE units_left > 0
