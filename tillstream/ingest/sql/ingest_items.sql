-- Generated ids and lineage are left out.
SELECT product_id, product_name, order_id, quantity, price FROM item_event JOIN order_event USING (delivery)
