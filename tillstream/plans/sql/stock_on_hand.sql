SELECT product_id, warehouse_id, count(*) AS movements, coalesce(sum(quantity_change), 0)::BIGINT AS on_hand,
       max(timestamp) AS last_movement,
       coalesce(-sum(quantity_change) FILTER (reason = 'sale' AND timestamp::DATE BETWEEN '2025-03-03' AND '2025-03-30'), 0)::BIGINT
           AS sold_28d,
       CASE WHEN sold_28d > 0 THEN 28 * greatest(on_hand, 0) / sold_28d END AS days_of_cover,
       sold_28d > 0 AND sold_28d > 2 * on_hand AS reorder
FROM movement GROUP BY product_id, warehouse_id
