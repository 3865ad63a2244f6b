-- Each line of a valid order costed at the product version valid on its order date.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, order_date FROM raw_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0
), l AS (SELECT DISTINCT i.* FROM raw_order_items i JOIN o USING (order_id) WHERE i.product_id IS NOT NULL),
c AS (SELECT DISTINCT ON (product_id) product_id, cost AS current_cost FROM raw_products)
SELECT l.order_item_id, l.order_id, l.product_id, o.order_date, h.cost AS historic_cost, c.current_cost,
       COALESCE(h.cost IS NOT NULL AND c.current_cost IS NOT NULL AND h.cost <> c.current_cost, FALSE) AS cost_changed
FROM l JOIN o USING (order_id)
LEFT JOIN products_snapshot h ON h.product_id = l.product_id AND h.valid_from <= CAST(o.order_date AS TIMESTAMP)
     AND (h.valid_to IS NULL OR CAST(o.order_date AS TIMESTAMP) < h.valid_to)
LEFT JOIN c ON c.product_id = l.product_id
