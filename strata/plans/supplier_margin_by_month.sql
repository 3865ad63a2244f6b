-- Supplier and cost of each line at its order date, else of the product's first version, added up by month.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, order_date FROM raw_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0
), l AS (
  SELECT i.product_id, o.order_date, i.quantity, i.quantity * i.unit_price - i.discount AS net
  FROM (SELECT DISTINCT * FROM raw_order_items) i JOIN o USING (order_id)
), first_version AS (
  SELECT * FROM products_snapshot QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) = 1
), c AS (
  SELECT l.*, CASE WHEN h.product_id IS NULL THEN f.supplier ELSE h.supplier END AS supplier,
         CASE WHEN h.product_id IS NULL THEN f.cost ELSE h.cost END AS unit_cost
  FROM l LEFT JOIN products_snapshot h ON h.product_id = l.product_id AND h.valid_from <= CAST(l.order_date AS TIMESTAMP)
       AND (h.valid_to IS NULL OR CAST(l.order_date AS TIMESTAMP) < h.valid_to)
  LEFT JOIN first_version f ON f.product_id = l.product_id
), m AS (
  SELECT COALESCE(NULLIF(trim(supplier, ' '), ''), 'Unknown') AS supplier, CAST(date_trunc('month', order_date) AS DATE) AS month,
         COUNT(*) AS lines, COUNT(net + unit_cost) AS costed_lines,
         COALESCE(SUM(net) FILTER (WHERE unit_cost IS NOT NULL), 0) AS revenue,
         COALESCE(SUM(quantity * unit_cost) FILTER (WHERE net IS NOT NULL), 0) AS cost
  FROM c GROUP BY ALL
)
SELECT *, CASE WHEN revenue > 0 THEN
         sign(revenue - cost) * ((CAST(abs(revenue - cost) * 100 AS HUGEINT) * 20000 + CAST(revenue * 100 AS HUGEINT))
                                 // (2 * CAST(revenue * 100 AS HUGEINT)))::DOUBLE / 100 END AS margin_pct
FROM m
