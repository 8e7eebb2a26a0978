SELECT product_id,
       first(product_name ORDER BY load_timestamp DESC, item_id DESC) FILTER (product_name != '') AS product_name,
       first(price ORDER BY load_timestamp DESC, item_id DESC) FILTER (price IS NOT NULL) AS price,
       count(DISTINCT nullif(product_name, '')) AS names, min(price) AS min_price, max(price) AS max_price,
       count(DISTINCT order_id) AS orders, min(load_timestamp) AS first_seen, max(load_timestamp) AS last_seen
FROM item WHERE product_id IS NOT NULL GROUP BY product_id
