-- Daily load batches applied by event id: each id keeps its rows from the latest load date carrying it.
SELECT * EXCLUDE (d, latest) FROM (
  SELECT *, CAST(created_at AS DATE) AS d, MAX(CAST(created_at AS DATE)) OVER (PARTITION BY event_id) AS latest
  FROM raw_customer_events
) WHERE d = latest
