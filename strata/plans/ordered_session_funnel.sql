-- Sessions reaching each stage at or after reaching the previous one.
WITH e AS (
  SELECT session_id, event_timestamp, lower(event_type) AS t FROM raw_customer_events
  QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY created_at DESC) = 1
), u AS (SELECT * FROM e WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL),
r1 AS (SELECT session_id, MIN(event_timestamp) AS at FROM u WHERE t = 'page_view' GROUP BY 1),
r2 AS (SELECT u.session_id, MIN(event_timestamp) AS at FROM u JOIN r1 USING (session_id) WHERE t = 'product_view' AND event_timestamp >= r1.at GROUP BY 1),
r3 AS (SELECT u.session_id, MIN(event_timestamp) AS at FROM u JOIN r2 USING (session_id) WHERE t = 'add_to_cart' AND event_timestamp >= r2.at GROUP BY 1),
r4 AS (SELECT u.session_id, MIN(event_timestamp) AS at FROM u JOIN r3 USING (session_id) WHERE t = 'checkout' AND event_timestamp >= r3.at GROUP BY 1),
r5 AS (SELECT u.session_id, MIN(event_timestamp) AS at FROM u JOIN r4 USING (session_id) WHERE t = 'purchase' AND event_timestamp >= r4.at GROUP BY 1),
c AS (
  SELECT 1 AS stage_number, 'page_view' AS stage, (SELECT COUNT(*) FROM r1) AS sessions
  UNION ALL SELECT 2, 'product_view', (SELECT COUNT(*) FROM r2)
  UNION ALL SELECT 3, 'add_to_cart', (SELECT COUNT(*) FROM r3)
  UNION ALL SELECT 4, 'checkout', (SELECT COUNT(*) FROM r4)
  UNION ALL SELECT 5, 'purchase', (SELECT COUNT(*) FROM r5)
)
SELECT stage_number, stage, sessions::BIGINT AS sessions,
       CASE WHEN LAG(sessions) OVER (ORDER BY stage_number) > 0 THEN
            ((20000 * sessions + LAG(sessions) OVER (ORDER BY stage_number)) // (2 * LAG(sessions) OVER (ORDER BY stage_number)))::DOUBLE / 100
       END AS step_rate
FROM c
