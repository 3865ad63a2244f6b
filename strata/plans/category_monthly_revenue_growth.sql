-- Monthly revenue per category group on a gap-free grid with month-over-month and year-over-year growth.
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
  FROM raw_products WHERE product_id IS NOT NULL
), x AS (
  SELECT date_trunc('month', o.order_date)::DATE AS month, p.category_group, l.quantity * l.unit_price - l.discount AS net
  FROM l JOIN o USING (order_id) LEFT JOIN p USING (product_id)
), last AS (SELECT MAX(month) AS last FROM x),
rev AS (SELECT category_group, month, SUM(net) AS rev FROM x WHERE category_group IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT category_group, unnest(generate_series(MIN(month), (SELECT last FROM last), INTERVAL 1 MONTH))::DATE AS month
  FROM rev GROUP BY category_group
), f AS (SELECT g.category_group, g.month, COALESCE(rev, 0) AS revenue FROM grid g LEFT JOIN rev USING (category_group, month)),
w AS (
  SELECT *, COALESCE(LAG(revenue, 1) OVER (PARTITION BY category_group ORDER BY month), 0) AS prev_month_revenue,
         COALESCE(LAG(revenue, 12) OVER (PARTITION BY category_group ORDER BY month), 0) AS prev_year_revenue
  FROM f
)
SELECT category_group, month, revenue, prev_month_revenue, prev_year_revenue,
       CASE WHEN prev_month_revenue > 0 THEN sign(revenue - prev_month_revenue)
            * ((20000 * abs(CAST((revenue - prev_month_revenue) * 100 AS HUGEINT)) + CAST(prev_month_revenue * 100 AS HUGEINT))
               // (2 * CAST(prev_month_revenue * 100 AS HUGEINT)))::DOUBLE / 100 END AS mom_growth_pct,
       CASE WHEN prev_year_revenue > 0 THEN sign(revenue - prev_year_revenue)
            * ((20000 * abs(CAST((revenue - prev_year_revenue) * 100 AS HUGEINT)) + CAST(prev_year_revenue * 100 AS HUGEINT))
               // (2 * CAST(prev_year_revenue * 100 AS HUGEINT)))::DOUBLE / 100 END AS yoy_growth_pct
FROM w
