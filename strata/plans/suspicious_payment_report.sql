-- Distinct payments breaking at least one suspicion rule.
WITH p AS (SELECT DISTINCT * FROM raw_payments),
r AS (
  SELECT payment_id, order_id, payment_method, transaction_amount, processing_fee,
         list_filter([CASE WHEN processing_fee > transaction_amount * 0.10 THEN 'high_fee' END,
                      CASE WHEN lower(payment_status) = 'failed' AND transaction_amount > 1000 THEN 'large_failed' END,
                      CASE WHEN gateway IS NULL OR trim(gateway, ' ') = '' THEN 'missing_gateway' END], lambda x: x IS NOT NULL) AS reasons
  FROM p
)
SELECT r.*, r.order_id IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL) IS TRUE AS order_exists
FROM r WHERE len(reasons) > 0
