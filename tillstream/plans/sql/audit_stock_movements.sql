SELECT *, 'wrong_sign' AS problem FROM movement
WHERE (reason IN ('restock', 'return') AND quantity_change < 0) OR (reason IN ('sale', 'damage') AND quantity_change > 0)
UNION ALL SELECT *, 'no_change' FROM movement WHERE quantity_change IS NULL OR quantity_change = 0
UNION ALL SELECT *, 'reused_id' FROM movement WHERE inventory_id IN (SELECT inventory_id FROM movement GROUP BY 1 HAVING count(*) > 1)
