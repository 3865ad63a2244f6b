-- Repeated non-null key values and whether all their rows are identical.
SELECT 'raw_products' AS table_name, 'product_id' AS column_name, product_id AS key_value, COUNT(*)::BIGINT AS occurrences,
       COUNT(DISTINCT r) = 1 AS identical_rows FROM (SELECT product_id, raw_products AS r FROM raw_products) WHERE product_id IS NOT NULL GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'raw_customer_events', 'event_id', event_id, COUNT(*), COUNT(DISTINCT r) = 1 FROM (SELECT event_id, raw_customer_events AS r FROM raw_customer_events) WHERE event_id IS NOT NULL GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'raw_stores', 'store_id', store_id, COUNT(*), COUNT(DISTINCT r) = 1 FROM (SELECT store_id, raw_stores AS r FROM raw_stores) WHERE store_id IS NOT NULL GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'raw_payments', 'payment_id', payment_id, COUNT(*), COUNT(DISTINCT r) = 1 FROM (SELECT payment_id, raw_payments AS r FROM raw_payments) WHERE payment_id IS NOT NULL GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'raw_inventory', 'inventory_id', inventory_id, COUNT(*), COUNT(DISTINCT r) = 1 FROM (SELECT inventory_id, raw_inventory AS r FROM raw_inventory) WHERE inventory_id IS NOT NULL GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'raw_order_items', 'order_item_id', order_item_id, COUNT(*), COUNT(DISTINCT r) = 1 FROM (SELECT order_item_id, raw_order_items AS r FROM raw_order_items) WHERE order_item_id IS NOT NULL GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'raw_customers', 'customer_id', customer_id, COUNT(*), COUNT(DISTINCT r) = 1 FROM (SELECT customer_id, raw_customers AS r FROM raw_customers) WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'raw_orders', 'order_id', order_id, COUNT(*), COUNT(DISTINCT r) = 1 FROM (SELECT order_id, raw_orders AS r FROM raw_orders) WHERE order_id IS NOT NULL GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
