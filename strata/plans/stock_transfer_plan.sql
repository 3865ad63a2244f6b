-- Overlaps of the needs and surpluses of each product when both are laid end to end, largest first.
WITH p AS (
  SELECT product_id, store_id, greatest(MAX(quantity_on_hand), 0)::BIGINT AS held, MAX(reorder_point)::BIGINT AS point, MAX(reorder_quantity)::BIGINT AS quantity
  FROM raw_inventory WHERE product_id IS NOT NULL AND store_id IS NOT NULL GROUP BY product_id, store_id
  HAVING MAX(quantity_on_hand) IS NOT NULL AND MAX(reorder_point) IS NOT NULL AND MAX(reorder_quantity) IS NOT NULL
), n AS (
  SELECT product_id, store_id, need, SUM(need) OVER (PARTITION BY product_id ORDER BY need DESC, store_id ROWS UNBOUNDED PRECEDING) AS need_end
  FROM (SELECT *, point + 1 - held AS need FROM p WHERE held <= point)
), s AS (
  SELECT product_id, store_id, surplus, SUM(surplus) OVER (PARTITION BY product_id ORDER BY surplus DESC, store_id ROWS UNBOUNDED PRECEDING) AS surplus_end
  FROM (SELECT *, held - greatest(2 * quantity, point + 1) AS surplus FROM p) WHERE surplus > 0
)
SELECT n.product_id, s.store_id AS from_store_id, n.store_id AS to_store_id,
       (least(need_end, surplus_end) - greatest(need_end - need, surplus_end - surplus))::BIGINT AS units
FROM n JOIN s ON n.product_id = s.product_id AND least(need_end, surplus_end) > greatest(need_end - need, surplus_end - surplus)
