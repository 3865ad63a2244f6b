-- Derived labels outside their accepted lists (empty when the builds are right).
SELECT * FROM (
  SELECT 'silver_products' AS table_name, 'category_group' AS column_name, category_group AS bad_value, COUNT(*)::BIGINT AS occurrences
  FROM silver_products WHERE category_group NOT IN ('Tech & Office', 'Fashion & Accessories', 'Home & Living', 'Sports & Outdoors', 'Books & Media', 'Other') GROUP BY 3
  UNION ALL SELECT 'silver_products', 'price_tier', price_tier, COUNT(*) FROM silver_products
  WHERE price_tier NOT IN ('Budget', 'Mid', 'Premium', 'Unknown') GROUP BY 3
  UNION ALL SELECT 'silver_stores', 'store_age_category', store_age_category, COUNT(*) FROM silver_stores
  WHERE store_age_category NOT IN ('New', 'Established', 'Mature', 'Unknown') GROUP BY 3
  UNION ALL SELECT 'silver_stores', 'region', region, COUNT(*) FROM silver_stores
  WHERE region NOT IN ('West', 'South', 'Central', 'East', 'Other') GROUP BY 3
  UNION ALL SELECT 'silver_inventory', 'stock_status', stock_status, COUNT(*) FROM silver_inventory
  WHERE stock_status NOT IN ('Critical', 'Low', 'Overstock', 'Normal') GROUP BY 3
  UNION ALL SELECT 'silver_customer_events', 'device_category', device_category, COUNT(*) FROM silver_customer_events
  WHERE device_category NOT IN ('Mobile', 'Desktop', 'Other') GROUP BY 3
  UNION ALL SELECT 'gold_inventory_alerts', 'severity', severity, COUNT(*) FROM gold_inventory_alerts
  WHERE severity NOT IN ('High', 'Medium', 'Low') GROUP BY 3
)
