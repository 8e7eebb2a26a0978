WITH summed AS (
    SELECT order_id, count(item_id) AS line_count, any_value(total_amount::VARCHAR::DECIMAL(38, 2)) AS total_amount,
           coalesce(sum(quantity * price::VARCHAR::DECIMAL(18, 2)), 0) AS lines_amount,
           count(item_id) FILTER (quantity IS NULL OR price IS NULL) AS incomplete
    FROM current_order LEFT JOIN current_line USING (order_id) GROUP BY order_id
)
SELECT order_id,
       CASE WHEN total_amount IS NULL THEN 'no_total' WHEN incomplete > 0 THEN 'incomplete_lines'
            WHEN line_count = 0 AND total_amount != 0 THEN 'no_lines' WHEN total_amount != lines_amount THEN 'mismatch' END AS problem,
       line_count, total_amount, lines_amount, total_amount - lines_amount AS difference
FROM summed WHERE problem IS NOT NULL
