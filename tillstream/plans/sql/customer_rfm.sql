SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS m_score
FROM (
    SELECT customer_id, DATE '2025-03-31' - max(order_date) AS recency_days, count(*) AS frequency,
           coalesce(sum(total_amount::VARCHAR::DECIMAL(38, 2)), 0) AS monetary
    FROM current_order WHERE customer_id IS NOT NULL AND order_date < DATE '2025-03-31' GROUP BY customer_id
)
