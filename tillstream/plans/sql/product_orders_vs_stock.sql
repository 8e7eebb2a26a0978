WITH ordered AS (SELECT product_id, count(DISTINCT order_id) AS orders, sum(quantity) AS units FROM current_line GROUP BY 1),
moved AS (
    SELECT product_id, sum(quantity_change) FILTER (reason = 'restock') AS restocked,
           sum(quantity_change) FILTER (reason = 'return') AS returned, -sum(quantity_change) FILTER (reason = 'sale') AS sold,
           -sum(quantity_change) FILTER (reason = 'damage') AS damaged, sum(quantity_change) AS net
    FROM movement GROUP BY 1
)
SELECT product_id, coalesce(ordered.orders, 0) AS orders, coalesce(units, 0)::BIGINT AS units_ordered,
       coalesce(restocked, 0)::BIGINT AS units_restocked, coalesce(returned, 0)::BIGINT AS units_returned,
       coalesce(sold, 0)::BIGINT AS units_sold, coalesce(damaged, 0)::BIGINT AS units_damaged, coalesce(net, 0)::BIGINT AS net_change,
       units_ordered - units_sold AS unbooked_units, CASE WHEN units_sold > 0 THEN units_returned / units_sold END AS return_rate
FROM ordered FULL JOIN moved USING (product_id) WHERE product_id IS NOT NULL
