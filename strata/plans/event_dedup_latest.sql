-- Latest loaded copy of each event id, with copies and first load time.
SELECT e.*, copies, first_loaded_at FROM (
  SELECT * FROM raw_customer_events QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY created_at DESC) = 1
) e JOIN (
  SELECT event_id, COUNT(*)::BIGINT AS copies, MIN(created_at) AS first_loaded_at FROM raw_customer_events GROUP BY event_id
) USING (event_id)
