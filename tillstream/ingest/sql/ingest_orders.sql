-- Generated ids and lineage are left out.
SELECT order_id, customer_id, order_date, status, total_amount FROM order_event
