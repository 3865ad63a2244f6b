-- Stores ranked by stock value within their region.
WITH v AS (
  SELECT s.store_id, s.region, COALESCE(SUM(i.inventory_value), 0) AS total_inventory_value
  FROM silver_stores s LEFT JOIN silver_inventory i USING (store_id) GROUP BY s.store_id, s.region
), t AS (SELECT *, SUM(CAST(total_inventory_value * 100 AS HUGEINT)) OVER (PARTITION BY region) AS region_c FROM v)
SELECT store_id, region, total_inventory_value,
       DENSE_RANK() OVER (PARTITION BY region ORDER BY total_inventory_value DESC)::INTEGER AS region_rank,
       CASE WHEN region_c <> 0 THEN sign(CAST(total_inventory_value * 100 AS HUGEINT)) * sign(region_c)
            * ((20000 * abs(CAST(total_inventory_value * 100 AS HUGEINT)) + abs(region_c)) // (2 * abs(region_c)))::DOUBLE / 100 END
         AS share_of_region_pct
FROM t
