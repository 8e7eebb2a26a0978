-- The record itself is left out: it holds generated ids.
SELECT table_name, table_name || '/2025/04/28/06/07' AS folder, entity_id, amount,
       CASE table_name
           WHEN 'order' THEN 'batch_id,customer_id,load_timestamp,order_date,order_id,source_file,status,total_amount'
           WHEN 'item' THEN 'batch_id,item_id,load_timestamp,order_id,price,product_id,product_name,quantity,source_file'
           WHEN 'shipping_address' THEN 'batch_id,city,country,load_timestamp,order_id,shipping_address_id,source_file,street'
           WHEN 'inventory' THEN
               'batch_id,inventory_id,load_timestamp,product_id,quantity_change,reason,source_file,timestamp,warehouse_id'
           ELSE 'activity_type,batch_id,ip_address,load_timestamp,platform,session_id,source_file,timestamp,'
               || 'user_activity_id,user_agent,user_id'
       END AS record_keys,
       event_type || '_202504280607088123' AS source_file, '2025-04-28 06:07:08.123456+00:00' AS load_text
FROM normalized_row JOIN judged USING (delivery)
