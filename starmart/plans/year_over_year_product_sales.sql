WITH y AS (
  SELECT p.product_name, t.year, SUM(f.total_sale_amount) AS total_sales
  FROM fact_sales f
  JOIN dim_product p ON f.product_id = p.product_id
  JOIN dim_time t ON f.time_id = t.time_id
  GROUP BY p.product_name, t.year
)
SELECT a.product_name, a.year, a.total_sales, b.total_sales AS prior_sales,
       CASE WHEN b.total_sales <> 0
            THEN CAST(a.total_sales - b.total_sales AS DOUBLE) / CAST(b.total_sales AS DOUBLE) END AS growth
FROM y a LEFT JOIN y b
  ON a.product_name IS NOT DISTINCT FROM b.product_name AND b.year = a.year - 1
