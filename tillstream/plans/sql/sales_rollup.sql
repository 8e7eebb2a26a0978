SELECT 3 - grouping(country) - grouping(city) - grouping(week_start) AS level, country, city, week_start,
       count(DISTINCT order_id) AS orders, count(DISTINCT o.customer_id) AS customers,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(quantity * price), 0) AS revenue
FROM (SELECT *, date_trunc('week', order_date)::DATE AS week_start FROM addressed_order) o LEFT JOIN current_line USING (order_id)
GROUP BY ROLLUP (country, city, week_start) HAVING count(*) > 0
