WITH dated AS (
    SELECT *, date_trunc('week', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_week
    FROM current_order WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cohort AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1)
SELECT cohort_week, (order_date - cohort_week) // 7 AS week_offset, count(DISTINCT customer_id) AS customers, cohort_size,
       customers / cohort_size AS retention, count(*) AS orders, coalesce(sum(total_amount), 0) AS amount
FROM dated JOIN cohort USING (cohort_week) GROUP BY 1, 2, cohort_size
