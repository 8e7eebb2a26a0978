SELECT product_id, warehouse_id, day,
       coalesce(sum(quantity_change) FILTER (timestamp::DATE < day), 0)::BIGINT AS opening,
       coalesce(sum(quantity_change) FILTER (timestamp::DATE = day AND quantity_change > 0), 0)::BIGINT AS units_in,
       coalesce(-sum(quantity_change) FILTER (timestamp::DATE = day AND quantity_change < 0), 0)::BIGINT AS units_out,
       opening + units_in - units_out AS closing
FROM (SELECT DISTINCT product_id, warehouse_id, timestamp::DATE AS day FROM complete_movement)
JOIN complete_movement USING (product_id, warehouse_id)
GROUP BY product_id, warehouse_id, day
