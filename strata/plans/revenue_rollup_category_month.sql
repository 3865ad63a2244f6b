-- Line revenue by category group and month with subtotals and a grand total.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, order_date FROM raw_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0
), l AS (SELECT DISTINCT i.* FROM raw_order_items i JOIN o USING (order_id)),
p AS (
  SELECT DISTINCT ON (product_id) product_id,
         CASE WHEN upper(category) IN ('ELECTRONICS', 'OFFICE SUPPLIES') THEN 'Tech & Office'
              WHEN upper(category) IN ('CLOTHING', 'ACCESSORIES') THEN 'Fashion & Accessories'
              WHEN upper(category) IN ('HOME & GARDEN', 'FURNITURE') THEN 'Home & Living'
              WHEN upper(category) IN ('SPORTS', 'OUTDOOR') THEN 'Sports & Outdoors'
              WHEN upper(category) IN ('BOOKS', 'MEDIA') THEN 'Books & Media'
              ELSE 'Other' END AS category_group
  FROM raw_products
), x AS (
  SELECT p.category_group, date_trunc('month', o.order_date)::DATE AS month, l.quantity * l.unit_price - l.discount AS net
  FROM l JOIN o USING (order_id) LEFT JOIN p USING (product_id)
)
SELECT 'cell' AS level, category_group, month, SUM(net) AS revenue, COUNT(*)::BIGINT AS line_count FROM x GROUP BY category_group, month
UNION ALL SELECT 'category', category_group, NULL, SUM(net), COUNT(*) FROM x GROUP BY category_group
UNION ALL SELECT 'total', NULL, NULL, SUM(net), COUNT(*) FROM x
