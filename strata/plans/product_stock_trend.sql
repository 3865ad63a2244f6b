-- Units on hand per product on 2024-05-01, 2024-06-01 and 2024-07-01 from the inventory history.
WITH d AS (SELECT unnest([DATE '2024-05-01', DATE '2024-06-01', DATE '2024-07-01']) AS as_of_date),
v AS (
  SELECT d.as_of_date, h.* FROM inventory_snapshot h JOIN d
  ON h.valid_from <= CAST(d.as_of_date AS TIMESTAMP) AND (h.valid_to IS NULL OR CAST(d.as_of_date AS TIMESTAMP) < h.valid_to)
)
SELECT product_id, as_of_date, SUM(greatest(COALESCE(quantity_on_hand, 0), 0))::BIGINT AS units_on_hand,
       COUNT(DISTINCT store_id)::BIGINT AS stores
FROM v GROUP BY product_id, as_of_date
