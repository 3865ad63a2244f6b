-- Ten highest-revenue products per cleaned category over lines of valid orders.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id FROM raw_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0
), l AS (SELECT DISTINCT i.* FROM raw_order_items i JOIN o USING (order_id)),
p AS (SELECT DISTINCT ON (product_id) product_id, upper(trim(category, ' ')) AS category FROM raw_products),
s AS (
  SELECT product_id, SUM(quantity * unit_price - discount) AS revenue, SUM(quantity)::BIGINT AS units
  FROM l GROUP BY product_id
), r AS (
  SELECT category, ROW_NUMBER() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id)::INTEGER AS rank,
         product_id, revenue, units
  FROM s JOIN p USING (product_id)
)
SELECT * FROM r WHERE rank <= 10
