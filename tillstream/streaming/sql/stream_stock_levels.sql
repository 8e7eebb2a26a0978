SELECT product_id, warehouse_id, coalesce(sum(quantity_change) FILTER (NOT is_new), 0)::BIGINT AS opening,
       coalesce(sum(quantity_change), 0)::BIGINT AS on_hand, count(*) FILTER (is_new) AS new_movements, max(timestamp) AS last_movement
FROM (SELECT *, false AS is_new FROM movement UNION ALL SELECT *, true FROM new_movement) GROUP BY 1, 2
