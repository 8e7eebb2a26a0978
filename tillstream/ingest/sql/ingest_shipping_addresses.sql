-- Generated ids and lineage are left out.
SELECT order_id, street, city, country FROM order_event
