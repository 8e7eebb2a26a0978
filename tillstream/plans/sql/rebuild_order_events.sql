SELECT 'order' AS event_type, order_id, customer_id, order_date, status, total_amount,
       coalesce((
           SELECT list(struct_pack(product_id, product_name, quantity, price) ORDER BY item_id)
           FROM current_line l WHERE l.order_id = o.order_id
       ), []) AS items,
       struct_pack(street, city, country) AS shipping_address
FROM addressed_order o
