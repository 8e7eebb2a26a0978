SELECT order_id, customer_id, status, has_address, street, city, country,
       (SELECT count(DISTINCT (a.street, a.city, a.country)) FROM shipping_address a WHERE a.order_id = o.order_id) AS address_versions,
       (SELECT count(DISTINCT a.country) FROM shipping_address a WHERE a.order_id = o.order_id) AS countries
FROM addressed_order o
