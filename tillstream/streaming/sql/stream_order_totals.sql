SELECT order_date, status, count(*) AS orders, coalesce(sum(i.units), 0)::BIGINT AS units,
       coalesce(sum(total_amount::VARCHAR::DECIMAL(38, 2)), 0) AS amount
FROM newest_order_event LEFT JOIN (SELECT delivery, sum(quantity) AS units FROM item_event GROUP BY 1) i USING (delivery)
GROUP BY order_date, status
