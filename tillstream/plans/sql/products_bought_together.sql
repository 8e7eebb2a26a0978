WITH holding AS (SELECT product_id, count(*) AS baskets FROM basket GROUP BY 1),
partner AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS together
    FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id != b.product_id GROUP BY 1, 2 HAVING together >= 2
)
SELECT p.product_id, row_number() OVER (PARTITION BY p.product_id ORDER BY together DESC, other_id) AS rank, other_id, together,
       together / own.baskets AS confidence, confidence / (other.baskets / (SELECT count(DISTINCT order_id) FROM basket)) AS lift
FROM partner p JOIN holding own USING (product_id) JOIN holding other ON other.product_id = other_id
QUALIFY rank <= 5
