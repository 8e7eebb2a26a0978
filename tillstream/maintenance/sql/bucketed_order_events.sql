SELECT batch_id, item_id, h.order_id, customer_id, order_date, status, product_id, product_name, quantity, price,
       quantity * price AS line_amount, street, city, country
FROM (SELECT DISTINCT * FROM order_header) h
LEFT JOIN (SELECT DISTINCT * FROM item) i USING (batch_id)
LEFT JOIN (SELECT DISTINCT * FROM shipping_address) a USING (batch_id)
