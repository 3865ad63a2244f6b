-- Raw customer_events as read, with the load stamp.
SELECT *, TIMESTAMP '2024-07-01 03:00:00' AS loaded_at FROM raw_customer_events
