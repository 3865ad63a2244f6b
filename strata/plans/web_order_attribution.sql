-- Valid orders with the customer's last visit that started on the order date or one of the 7 dates before.
WITH e AS (
  SELECT * FROM raw_customer_events QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY created_at DESC) = 1
), v AS (
  SELECT customer_id, session_id, event_timestamp AS visit_start, page_url AS landing_url, device_type
  FROM e WHERE customer_id IS NOT NULL AND session_id IS NOT NULL AND event_timestamp IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id, session_id ORDER BY event_timestamp, event_id) = 1
), d AS (SELECT DISTINCT device_type, device_category FROM silver_customer_events)
SELECT o.order_id, o.customer_id, o.order_date, o.amount, COUNT(v.session_id) OVER (PARTITION BY o.order_id)::BIGINT AS visits,
       v.session_id, v.visit_start, v.landing_url, d.device_category
FROM (SELECT DISTINCT order_id, customer_id, order_date, amount FROM silver_orders) o
LEFT JOIN v ON v.customer_id = o.customer_id AND CAST(v.visit_start AS DATE) BETWEEN o.order_date - 7 AND o.order_date
LEFT JOIN d ON v.session_id IS NOT NULL AND d.device_type IS NOT DISTINCT FROM v.device_type
QUALIFY ROW_NUMBER() OVER (PARTITION BY o.order_id ORDER BY v.visit_start DESC NULLS LAST, v.session_id DESC) = 1
