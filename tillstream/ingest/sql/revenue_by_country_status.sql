SELECT country, status, count(DISTINCT order_id) AS orders, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * price::VARCHAR::DECIMAL(18, 2)), 0) AS revenue
FROM newest_order_event JOIN item_event USING (delivery)
GROUP BY country, status
