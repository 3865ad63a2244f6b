-- One row per raw row and checked column that is null.
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, customer_id AS row_id FROM raw_customers WHERE customer_id IS NULL
UNION ALL SELECT 'raw_orders', 'order_id', order_id FROM raw_orders WHERE order_id IS NULL
UNION ALL SELECT 'raw_products', 'product_id', product_id FROM raw_products WHERE product_id IS NULL
UNION ALL SELECT 'raw_customer_events', 'event_id', event_id FROM raw_customer_events WHERE event_id IS NULL
UNION ALL SELECT 'raw_stores', 'store_id', store_id FROM raw_stores WHERE store_id IS NULL
UNION ALL SELECT 'raw_payments', 'payment_id', payment_id FROM raw_payments WHERE payment_id IS NULL
UNION ALL SELECT 'raw_payments', 'order_id', payment_id FROM raw_payments WHERE order_id IS NULL
UNION ALL SELECT 'raw_inventory', 'inventory_id', inventory_id FROM raw_inventory WHERE inventory_id IS NULL
UNION ALL SELECT 'raw_inventory', 'product_id', inventory_id FROM raw_inventory WHERE product_id IS NULL
UNION ALL SELECT 'raw_inventory', 'store_id', inventory_id FROM raw_inventory WHERE store_id IS NULL
UNION ALL SELECT 'raw_order_items', 'order_item_id', order_item_id FROM raw_order_items WHERE order_item_id IS NULL
UNION ALL SELECT 'raw_order_items', 'order_id', order_item_id FROM raw_order_items WHERE order_id IS NULL
UNION ALL SELECT 'raw_order_items', 'product_id', order_item_id FROM raw_order_items WHERE product_id IS NULL
