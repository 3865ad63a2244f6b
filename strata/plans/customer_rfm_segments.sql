-- RFM scores: 1 + floor(5 * customers strictly worse / customers), at most 5.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, customer_id, order_date, amount FROM raw_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0
), c AS (
  SELECT customer_id, (DATE '2024-07-01' - MAX(order_date))::INTEGER AS recency_days,
         COUNT(*)::BIGINT AS frequency, SUM(amount) AS monetary FROM o GROUP BY customer_id
), r AS (
  SELECT *, COUNT(*) OVER () AS n,
         RANK() OVER (ORDER BY recency_days DESC) - 1 AS cr,
         RANK() OVER (ORDER BY frequency) - 1 AS cf,
         RANK() OVER (ORDER BY monetary) - 1 AS cm
  FROM c
)
SELECT customer_id, recency_days, frequency, monetary,
       LEAST(5, 1 + (5 * cr) // n)::INTEGER AS r_score,
       LEAST(5, 1 + (5 * cf) // n)::INTEGER AS f_score,
       LEAST(5, 1 + (5 * cm) // n)::INTEGER AS m_score,
       'R' || LEAST(5, 1 + (5 * cr) // n) || 'F' || LEAST(5, 1 + (5 * cf) // n) || 'M' || LEAST(5, 1 + (5 * cm) // n) AS rfm_cell
FROM r
