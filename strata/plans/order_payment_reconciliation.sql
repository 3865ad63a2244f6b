-- Each valid order against its distinct successful payments.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, amount FROM raw_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0
), p AS (
  SELECT order_id, COUNT(*)::BIGINT AS payment_count,
         COUNT(*) FILTER (WHERE lower(payment_status) IN ('completed', 'success', 'approved'))::BIGINT AS successful_count,
         SUM(transaction_amount) FILTER (WHERE lower(payment_status) IN ('completed', 'success', 'approved')) AS paid
  FROM (SELECT DISTINCT * FROM raw_payments) GROUP BY order_id
)
SELECT o.order_id, o.amount, COALESCE(payment_count, 0)::BIGINT AS payment_count,
       COALESCE(successful_count, 0)::BIGINT AS successful_count, COALESCE(paid, 0) AS paid_amount,
       COALESCE(paid, 0) - o.amount AS difference,
       CASE WHEN COALESCE(successful_count, 0) = 0 THEN 'unpaid'
            WHEN COALESCE(paid, 0) - o.amount = 0 THEN 'paid'
            WHEN COALESCE(paid, 0) - o.amount < 0 THEN 'underpaid' ELSE 'overpaid' END AS status
FROM o LEFT JOIN p USING (order_id)
