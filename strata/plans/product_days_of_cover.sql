-- Units on hand over the June daily sales rate, per catalog product.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, order_date FROM raw_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0
), l AS (SELECT DISTINCT i.* FROM raw_order_items i JOIN o USING (order_id)),
u AS (
  SELECT product_id, SUM(quantity) AS units FROM l JOIN o USING (order_id)
  WHERE order_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' GROUP BY product_id
), h AS (
  SELECT product_id, SUM(greatest(COALESCE(quantity_on_hand, 0), 0)) AS on_hand FROM (SELECT DISTINCT * FROM raw_inventory) GROUP BY product_id
), p AS (SELECT DISTINCT product_id FROM raw_products),
x AS (
  SELECT product_id, COALESCE(on_hand, 0)::BIGINT AS on_hand, COALESCE(units, 0)::BIGINT AS units_30d FROM p
  LEFT JOIN h USING (product_id) LEFT JOIN u USING (product_id)
), r AS (
  -- daily rate in millionths, rounded half away from zero
  SELECT *, sign(units_30d) * ((2000000 * abs(units_30d::HUGEINT) + 30) // 60) AS rate_u FROM x
)
SELECT product_id, on_hand, units_30d, rate_u::DOUBLE / 1000000 AS daily_rate,
       CASE WHEN units_30d > 0 THEN ((2 * 100000000 * on_hand::HUGEINT + rate_u) // (2 * rate_u))::DOUBLE / 100 END AS days_of_cover
FROM r
