-- Payment attempts per order in processing order, with retries after failures and the order's outcome.
WITH p AS (
  SELECT DISTINCT * FROM raw_payments WHERE order_id IS NOT NULL AND processed_at IS NOT NULL AND payment_id IS NOT NULL
), a AS (
  SELECT order_id, payment_id, processed_at, lower(trim(payment_status, ' ')) AS status,
         COALESCE(lower(payment_status) IN ('completed', 'success', 'approved'), FALSE) AS ok,
         ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY processed_at, payment_id) AS attempt_number
  FROM p
), w AS (
  SELECT *, LAG(ok) OVER (PARTITION BY order_id ORDER BY processed_at, payment_id) AS prev_ok,
         COUNT(*) OVER (PARTITION BY order_id) AS order_attempts,
         bool_or(ok) OVER (PARTITION BY order_id) AS order_paid,
         LAST_VALUE(status) OVER (PARTITION BY order_id ORDER BY processed_at, payment_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final_status
  FROM a
)
SELECT order_id, payment_id, attempt_number::INTEGER AS attempt_number, processed_at, status, ok AS is_successful,
       COALESCE(NOT prev_ok, FALSE) AS after_failure, order_attempts::BIGINT AS order_attempts, order_paid, final_status
FROM w
