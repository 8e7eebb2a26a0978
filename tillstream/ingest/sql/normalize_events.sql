-- batch_id and the record are left out: they hold generated ids.
SELECT message_id, table_name, emit_seq, product_id, publish_time AS load_timestamp,
       event_type || strftime(publish_time, '_%Y%m%d%H%M%S') || right((epoch_us(publish_time) // 1000)::VARCHAR, 4) AS source_file,
       table_name || strftime(publish_time, '/%Y/%m/%d/%H/%M/') || table_name || strftime(publish_time, '_%Y%m%d%H%M%S.json')
           AS archive_path
FROM normalized_row JOIN judged USING (delivery)
