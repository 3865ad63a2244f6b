-- Raw event rows by event date and load-lag bucket.
SELECT CAST(event_timestamp AS DATE) AS event_date,
       CASE WHEN event_timestamp IS NULL THEN 'no time'
            WHEN created_at < event_timestamp THEN 'early'
            WHEN created_at - event_timestamp < INTERVAL 60 SECOND THEN '<1m'
            WHEN created_at - event_timestamp < INTERVAL 1 HOUR THEN '1m-1h'
            WHEN created_at - event_timestamp < INTERVAL 24 HOUR THEN '1h-1d'
            WHEN created_at - event_timestamp < INTERVAL 7 DAY THEN '1d-7d'
            ELSE '>=7d' END AS bucket,
       COUNT(*)::BIGINT AS rows, COUNT(DISTINCT event_id)::BIGINT AS distinct_events
FROM raw_customer_events GROUP BY ALL
