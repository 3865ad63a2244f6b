-- Raw customers and orders failing silver validity, with the first rule they fail.
SELECT * FROM (
  SELECT 'raw_customers' AS table_name, customer_id AS record_id,
         CASE WHEN customer_id IS NULL THEN 'null customer_id' WHEN email IS NULL THEN 'null email'
              WHEN NOT contains(email, '@') THEN 'email without @' END AS reason
  FROM raw_customers
  UNION ALL
  SELECT 'raw_orders', order_id,
         CASE WHEN order_id IS NULL THEN 'null order_id' WHEN customer_id IS NULL THEN 'null customer_id'
              WHEN order_date IS NULL THEN 'null order_date' WHEN amount IS NULL OR amount <= 0 THEN 'amount not positive' END
  FROM raw_orders
) WHERE reason IS NOT NULL
