WITH monthly AS (
  SELECT p.product_category AS category, t.year, t.month, SUM(f.total_sale_amount) AS total
  FROM fact_sales f
  JOIN dim_product p ON f.product_id = p.product_id
  JOIN dim_time t ON f.time_id = t.time_id
  GROUP BY p.product_category, t.year, t.month
  HAVING SUM(f.total_sale_amount) IS NOT NULL
), xy AS (
  SELECT category, CAST(12 * (year - 2020) + month - 1 AS DOUBLE) AS x, CAST(total AS DOUBLE) AS y FROM monthly
)
SELECT category, COUNT(*) AS months, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM xy GROUP BY category HAVING COUNT(DISTINCT x) >= 2
