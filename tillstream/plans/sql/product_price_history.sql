WITH priced AS (
    SELECT product_id, order_date, price, sum(sum(quantity)) OVER (PARTITION BY product_id, order_date) AS units
    FROM current_line WHERE product_id IS NOT NULL AND price IS NOT NULL AND order_date IS NOT NULL
    GROUP BY product_id, order_date, price
    QUALIFY row_number() OVER (PARTITION BY product_id, order_date ORDER BY count(*) DESC, price) = 1
), island AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date)
              - row_number() OVER (PARTITION BY product_id, price ORDER BY order_date) AS island
    FROM priced
)
SELECT product_id, min(order_date) AS first_date, max(order_date) AS last_date, price,
       lag(price) OVER (PARTITION BY product_id ORDER BY min(order_date)) AS previous_price,
       count(*) AS sale_days, coalesce(sum(units), 0)::BIGINT AS units
FROM island GROUP BY product_id, price, island.island
