WITH RECURSIVE contained AS (
    SELECT order_id, [product_id] AS product_ids, 0::BIGINT AS baskets FROM basket
    UNION ALL
    SELECT order_id, list_append(c.product_ids, product_id) AS grown, count(*) OVER (PARTITION BY c.product_ids, product_id) AS found
    FROM contained c JOIN basket USING (order_id)
    WHERE product_id > c.product_ids[-1] AND len(c.product_ids) < 4 QUALIFY found >= 3
), frequent AS (SELECT DISTINCT product_ids, baskets FROM contained WHERE len(product_ids) > 1)
SELECT product_ids, len(product_ids) AS set_size, baskets, baskets / (SELECT count(DISTINCT order_id) FROM basket) AS support,
       NOT EXISTS (
           SELECT 1 FROM frequent g WHERE len(g.product_ids) > len(f.product_ids) AND list_has_all(g.product_ids, f.product_ids)
       ) AS is_maximal
FROM frequent f
