-- Child key values missing from their parent, with the number of child rows carrying each.
WITH rel AS (
  SELECT 'raw_orders' AS child_table, 'customer_id' AS child_column, 'raw_customers' AS parent_table, customer_id AS v FROM raw_orders
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
  UNION ALL
  SELECT 'raw_customer_events', 'customer_id', 'raw_customers', customer_id FROM raw_customer_events
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
  UNION ALL
  SELECT 'raw_order_items', 'order_id', 'raw_orders', order_id FROM raw_order_items
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
  UNION ALL
  SELECT 'raw_payments', 'order_id', 'raw_orders', order_id FROM raw_payments
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
  UNION ALL
  SELECT 'raw_order_items', 'product_id', 'raw_products', product_id FROM raw_order_items
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL)
  UNION ALL
  SELECT 'raw_inventory', 'product_id', 'raw_products', product_id FROM raw_inventory
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL)
  UNION ALL
  SELECT 'raw_inventory', 'store_id', 'raw_stores', store_id FROM raw_inventory
  WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM raw_stores WHERE store_id IS NOT NULL)
)
SELECT child_table, child_column, parent_table, v AS missing_value, COUNT(*)::BIGINT AS child_rows
FROM rel GROUP BY ALL
