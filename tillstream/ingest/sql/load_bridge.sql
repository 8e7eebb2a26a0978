-- The final id is left out: it may be generated.
SELECT user_id, customer_id, NOT bool_or(stored) AS is_new, min(user_customer_bridge_id) AS kept_id
FROM (SELECT *, true AS stored FROM user_customer_bridge UNION ALL BY NAME SELECT *, false AS stored FROM user_customer_link)
WHERE user_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY user_id, customer_id
