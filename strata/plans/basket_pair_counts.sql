-- Product pairs in at least two baskets of valid orders, with support, confidence and lift.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id FROM raw_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0
), b AS (SELECT DISTINCT i.order_id, i.product_id FROM raw_order_items i JOIN o USING (order_id) WHERE i.product_id IS NOT NULL),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
per AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY product_id),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS pair_orders
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING COUNT(*) >= 2
)
SELECT product_a, product_b, pair_orders::BIGINT AS pair_orders, pa.orders::BIGINT AS orders_a, pb.orders::BIGINT AS orders_b,
       pair_orders / n.n AS support, pair_orders / pa.orders AS confidence_a_b, pair_orders / pb.orders AS confidence_b_a,
       (pair_orders / n.n) * n.n * n.n / (pa.orders * pb.orders) AS lift
FROM pairs JOIN per pa ON pa.product_id = product_a JOIN per pb ON pb.product_id = product_b, n
