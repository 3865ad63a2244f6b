-- Gap-free daily revenue with a 7-day rolling sum and mean and a running total.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, order_date, amount FROM raw_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0
), d AS (SELECT order_date, SUM(amount) AS revenue, COUNT(*) AS orders FROM o GROUP BY order_date),
cal AS (SELECT unnest(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM o),
f AS (SELECT order_date, COALESCE(revenue, 0) AS revenue, COALESCE(orders, 0)::BIGINT AS orders FROM cal LEFT JOIN d USING (order_date)),
w AS (
  SELECT *, SUM(revenue) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7d,
         SUM(revenue) OVER (ORDER BY order_date ROWS UNBOUNDED PRECEDING) AS cumulative_revenue
  FROM f
)
SELECT order_date, revenue, orders, revenue_7d,
       sign(revenue_7d) * ((2 * abs(CAST(revenue_7d * 100 AS HUGEINT)) + 7) // 14)::DOUBLE / 100 AS avg_7d,
       cumulative_revenue
FROM w
