-- The 19 source assertions: null counts and repeated non-null key values.
WITH nn AS (
  SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, COUNT(*) FILTER (WHERE customer_id IS NULL) AS failures FROM raw_customers
  UNION ALL SELECT 'raw_orders', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM raw_orders
  UNION ALL SELECT 'raw_products', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM raw_products
  UNION ALL SELECT 'raw_customer_events', 'event_id', COUNT(*) FILTER (WHERE event_id IS NULL) FROM raw_customer_events
  UNION ALL SELECT 'raw_stores', 'store_id', COUNT(*) FILTER (WHERE store_id IS NULL) FROM raw_stores
  UNION ALL SELECT 'raw_payments', 'payment_id', COUNT(*) FILTER (WHERE payment_id IS NULL) FROM raw_payments
  UNION ALL SELECT 'raw_inventory', 'inventory_id', COUNT(*) FILTER (WHERE inventory_id IS NULL) FROM raw_inventory
  UNION ALL SELECT 'raw_order_items', 'order_item_id', COUNT(*) FILTER (WHERE order_item_id IS NULL) FROM raw_order_items
  UNION ALL SELECT 'raw_payments', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM raw_payments
  UNION ALL SELECT 'raw_inventory', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM raw_inventory
  UNION ALL SELECT 'raw_inventory', 'store_id', COUNT(*) FILTER (WHERE store_id IS NULL) FROM raw_inventory
  UNION ALL SELECT 'raw_order_items', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM raw_order_items
  UNION ALL SELECT 'raw_order_items', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM raw_order_items
), uq AS (
  SELECT 'raw_products' AS table_name, 'product_id' AS column_name, (SELECT COUNT(*) FROM (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
  UNION ALL SELECT 'raw_customer_events', 'event_id', (SELECT COUNT(*) FROM (SELECT event_id FROM raw_customer_events WHERE event_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'raw_stores', 'store_id', (SELECT COUNT(*) FROM (SELECT store_id FROM raw_stores WHERE store_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'raw_payments', 'payment_id', (SELECT COUNT(*) FROM (SELECT payment_id FROM raw_payments WHERE payment_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'raw_inventory', 'inventory_id', (SELECT COUNT(*) FROM (SELECT inventory_id FROM raw_inventory WHERE inventory_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'raw_order_items', 'order_item_id', (SELECT COUNT(*) FROM (SELECT order_item_id FROM raw_order_items WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
)
SELECT table_name, column_name, 'not_null' AS check_type, failures::BIGINT AS failures, failures = 0 AS passed FROM nn
UNION ALL
SELECT table_name, column_name, 'unique', failures::BIGINT, failures = 0 FROM uq
