SELECT * FROM order_header WHERE load_timestamp <= TIMESTAMPTZ '2025-03-27 12:00:00Z'
