SELECT batch_id, CASE WHEN header_rows = 0 THEN 'no_header' WHEN address_rows = 0 THEN 'no_address' ELSE 'repeated_rows' END AS problem,
       * EXCLUDE (batch_id)
FROM (
    SELECT batch_id, count(*) FILTER (table_name = 'order') AS header_rows,
           count(*) FILTER (table_name = 'shipping_address') AS address_rows, count(*) FILTER (table_name = 'item') AS item_rows,
           count(DISTINCT item_id) AS distinct_items, min(load_timestamp) AS load_timestamp
    FROM loaded_row WHERE table_name IN ('order', 'item', 'shipping_address') GROUP BY batch_id
)
WHERE header_rows != 1 OR address_rows != 1 OR item_rows != distinct_items
