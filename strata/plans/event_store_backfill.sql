-- Weekly loads into a store by date: days that gain, lose or replace events, and their size after the load.
WITH r AS (
  SELECT DISTINCT event_id, created_at, CAST(event_timestamp AS DATE) AS day, CAST(date_trunc('week', created_at) AS DATE) AS week FROM raw_customer_events
), v AS (  -- the copy of each event that the store holds after each load that carries it
  SELECT event_id, week, day, LAG(day) OVER w AS old_day, LAG(week) OVER w IS NOT NULL AS known, LEAD(week) OVER w AS next_week
  FROM (SELECT * FROM r QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id, week ORDER BY created_at DESC) = 1)
  WINDOW w AS (PARTITION BY event_id ORDER BY week)
), m AS (
  SELECT week, day, (NOT known OR old_day IS DISTINCT FROM day)::INT AS added, 0 AS removed, (known AND old_day IS NOT DISTINCT FROM day)::INT AS replaced FROM v
  UNION ALL SELECT week, old_day, 0, 1, 0 FROM v WHERE known AND old_day IS DISTINCT FROM day
), c AS (SELECT week, day, SUM(added)::BIGINT AS a, SUM(removed)::BIGINT AS d, SUM(replaced)::BIGINT AS p FROM m GROUP BY week, day)
SELECT week AS load_week, day AS event_date, a AS added_events, d AS removed_events, p AS replaced_events,
       (SUM(a - d) OVER (PARTITION BY day ORDER BY week))::BIGINT AS stored_events
FROM c
