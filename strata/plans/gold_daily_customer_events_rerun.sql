-- Daily activity built on 2024-06-25 from events loaded before then, then rerun on 2024-07-01 replacing days from 2024-06-24.
WITH c AS (
  SELECT customer_id,
         max(array_to_string(list_transform(regexp_extract_all(trim(customer_name, ' '), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
             lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), '')) AS customer_name,
         max(lower(trim(email, ' '))) AS customer_email
  FROM raw_customers WHERE customer_id IS NOT NULL AND email IS NOT NULL AND contains(email, '@')
  GROUP BY customer_id
), ev AS (
  SELECT 1 AS run, * FROM raw_customer_events WHERE created_at < TIMESTAMP '2024-06-25 00:00:00'
  UNION ALL SELECT 2, * FROM raw_customer_events
), s AS (
  SELECT e.run, e.event_id, e.customer_id, e.session_id, e.event_type, e.event_timestamp, e.device_type, e.browser,
         c.customer_name, c.customer_email,
         CASE WHEN lower(e.device_type) IN ('mobile', 'tablet', 'smartphone') THEN 'Mobile'
              WHEN lower(e.device_type) IN ('desktop', 'laptop', 'pc') THEN 'Desktop' ELSE 'Other' END AS device_category,
         COALESCE(lower(e.event_type) IN ('purchase', 'checkout', 'conversion', 'order_completed'), FALSE) AS is_conversion,
         ROW_NUMBER() OVER (PARTITION BY e.run, e.session_id ORDER BY e.event_timestamp ASC NULLS LAST, e.event_id, e.created_at) AS seq
  FROM ev e LEFT JOIN c ON e.customer_id = c.customer_id
), g AS (
  SELECT run, customer_id, CAST(event_timestamp AS DATE) AS event_date,
         COUNT(*)::BIGINT AS total_events,
         COUNT(DISTINCT event_id) FILTER (WHERE lower(event_type) = 'page_view')::BIGINT AS page_views,
         COUNT(DISTINCT event_id) FILTER (WHERE lower(event_type) = 'product_view')::BIGINT AS product_views,
         COUNT(DISTINCT event_id) FILTER (WHERE lower(event_type) = 'add_to_cart')::BIGINT AS add_to_cart,
         COUNT(DISTINCT event_id) FILTER (WHERE lower(event_type) = 'checkout')::BIGINT AS checkouts,
         COUNT(DISTINCT event_id) FILTER (WHERE lower(event_type) = 'purchase')::BIGINT AS purchases,
         COUNT(DISTINCT session_id)::BIGINT AS sessions_count,
         AVG(seq)::DOUBLE AS avg_events_per_session,
         COUNT(DISTINCT device_type)::BIGINT AS unique_devices_used,
         COUNT(DISTINCT browser)::BIGINT AS unique_browsers_used,
         MAX(device_category COLLATE "binary") AS primary_device_category,
         MAX(browser COLLATE "binary") AS primary_browser,
         COALESCE(MAX(CASE WHEN is_conversion THEN 1 ELSE 0 END), 0)::INTEGER AS had_conversion,
         COALESCE(MAX(CASE WHEN lower(event_type) = 'purchase' THEN 1 ELSE 0 END), 0)::INTEGER AS made_purchase,
         MIN(event_timestamp) AS first_event_time, MAX(event_timestamp) AS last_event_time,
         date_diff('minute', MIN(event_timestamp), MAX(event_timestamp))::BIGINT AS total_active_minutes,
         MAX(customer_name) AS customer_name, MAX(customer_email) AS customer_email,
         CASE WHEN run = 1 THEN TIMESTAMP '2024-06-25 03:00:00' ELSE TIMESTAMP '2024-07-01 03:00:00' END AS calculated_at
  FROM s GROUP BY run, customer_id, CAST(event_timestamp AS DATE)
), fresh AS (SELECT * FROM g WHERE run = 2 AND event_date >= DATE '2024-06-24')
SELECT * EXCLUDE (run) FROM g
WHERE run = 1 AND NOT EXISTS (
  SELECT 1 FROM fresh f WHERE f.event_date = g.event_date AND f.customer_id IS NOT DISTINCT FROM g.customer_id)
UNION ALL
SELECT * EXCLUDE (run) FROM fresh
