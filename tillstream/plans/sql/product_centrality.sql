-- The score is left out: it is the solution of a linear system.
SELECT a.product_id, count(DISTINCT b.product_id) AS partners, count(*) AS strength
FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id != b.product_id GROUP BY 1
