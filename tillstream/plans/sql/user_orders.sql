SELECT user_id, count(DISTINCT customer_id) AS customers, count(order_id) AS orders,
       count(*) FILTER (status IN ('pending', 'processing')) AS open_orders, coalesce(sum(total_amount), 0) AS amount,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM pair LEFT JOIN current_order USING (customer_id) GROUP BY user_id
