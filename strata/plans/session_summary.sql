-- One row per recorded session over the latest copy of each event.
WITH e AS (
  SELECT * FROM raw_customer_events QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY created_at DESC) = 1
), s AS (
  SELECT session_id,
         COUNT(DISTINCT customer_id)::BIGINT AS customers, MIN(customer_id) AS customer_id,
         MIN(event_timestamp) AS start_time, MAX(event_timestamp) AS end_time,
         COUNT(*)::BIGINT AS events,
         COUNT(*) FILTER (WHERE lower(event_type) = 'page_view')::BIGINT AS page_views,
         COUNT(*) FILTER (WHERE lower(event_type) = 'add_to_cart')::BIGINT AS add_to_cart_events,
         COALESCE(bool_or(lower(event_type) IN ('purchase', 'checkout', 'conversion', 'order_completed')), FALSE) AS converted,
         arg_min_null(page_url, (event_timestamp IS NULL, event_timestamp, event_id)) AS entry_url,
         arg_max_null(page_url, (event_timestamp IS NULL, event_timestamp, event_id)) AS exit_url
  FROM e WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT session_id, customers, customer_id, start_time, end_time,
       COALESCE((epoch_us(end_time) - epoch_us(start_time)) // 1000000, 0)::BIGINT AS duration_seconds,
       events, page_views, add_to_cart_events, converted, events = 1 AS bounce, entry_url, exit_url
FROM s
