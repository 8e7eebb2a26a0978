-- Lineage is left out.
SELECT * EXCLUDE (delivery, message_id, publish_time), timestamp::DATE AS event_day FROM stock_event
