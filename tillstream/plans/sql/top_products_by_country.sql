SELECT country, row_number() OVER (PARTITION BY country ORDER BY sum(quantity) DESC, product_id) AS rank, product_id,
       sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS orders,
       sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY country) AS unit_share
FROM current_line JOIN addressed_order USING (order_id)
WHERE product_id IS NOT NULL AND quantity > 0
GROUP BY country, product_id QUALIFY rank <= 5
