-- Valid orders with lines: amount against the sum of line nets.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, amount FROM raw_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0
), l AS (SELECT DISTINCT i.* FROM raw_order_items i JOIN o USING (order_id)),
a AS (
  SELECT order_id, COUNT(*)::BIGINT AS line_count,
         COUNT(*) FILTER (WHERE quantity * unit_price - discount IS NULL)::BIGINT AS null_net_lines,
         SUM(quantity * unit_price - discount) AS lines_net_total
  FROM l GROUP BY order_id
)
SELECT order_id, amount, line_count, null_net_lines, lines_net_total, amount - lines_net_total AS difference,
       COALESCE(abs(amount - lines_net_total) > 0.01, TRUE) AS is_mismatch
FROM o JOIN a USING (order_id)
