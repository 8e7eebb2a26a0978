SELECT order_id, product_id, placed_at, units_ordered,
       coalesce(sum(quantity_change) FILTER (timestamp <= placed_at), 0)::BIGINT AS stock_then,
       least(units_ordered, units_ordered - stock_then) AS shortfall
FROM (SELECT order_id, product_id, placed_at, sum(quantity)::BIGINT AS units_ordered FROM current_line WHERE quantity > 0 GROUP BY 1, 2, 3)
JOIN movement USING (product_id)
GROUP BY 1, 2, 3, 4 HAVING units_ordered > stock_then
