-- Carts: sessions with an addition, bought if the customer purchases within 24 hours of the last one.
WITH e AS (
  SELECT customer_id, session_id, event_timestamp, lower(event_type) AS kind FROM raw_customer_events
  QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY created_at DESC) = 1
), c AS (
  SELECT customer_id, session_id, COUNT(*)::BIGINT AS cart_adds, MAX(event_timestamp) AS cart_time FROM e
  WHERE kind = 'add_to_cart' AND customer_id IS NOT NULL AND session_id IS NOT NULL AND event_timestamp IS NOT NULL
  GROUP BY customer_id, session_id
)
SELECT customer_id, session_id, cart_adds, cart_time,
       CASE WHEN EXISTS (SELECT 1 FROM e WHERE e.customer_id = c.customer_id AND kind = 'purchase'
                         AND e.event_timestamp BETWEEN c.cart_time AND c.cart_time + INTERVAL 24 HOUR) THEN 'bought'
            WHEN cart_time + INTERVAL 24 HOUR > TIMESTAMP '2024-07-01' THEN 'open' ELSE 'abandoned' END AS outcome,
       (SELECT MAX(email) FROM silver_customers s WHERE s.customer_id = c.customer_id) AS customer_email
FROM c
