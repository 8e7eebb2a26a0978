WITH RECURSIVE link AS (
    SELECT user_id, customer_id FROM user_customer_link WHERE user_id IS NOT NULL AND customer_id IS NOT NULL UNION SELECT * FROM pair
), reach AS (
    SELECT customer_id, customer_id AS reached FROM link
    UNION
    SELECT r.customer_id, b.customer_id FROM reach r JOIN link a ON a.customer_id = r.reached JOIN link b ON b.user_id = a.user_id
), named AS (SELECT customer_id, min(reached) AS cluster_id FROM reach GROUP BY 1)
SELECT *, count(*) FILTER (kind = 'user') OVER (PARTITION BY cluster_id) AS cluster_users,
       count(*) FILTER (kind = 'customer') OVER (PARTITION BY cluster_id) AS cluster_customers
FROM (
    SELECT 'customer' AS kind, customer_id AS member_id, cluster_id FROM named
    UNION SELECT 'user', user_id, cluster_id FROM link JOIN named USING (customer_id)
)
