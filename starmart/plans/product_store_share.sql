WITH ps AS (
  SELECT p.product_name, s.store_name, SUM(f.total_sale_amount) AS total_sales
  FROM fact_sales f
  JOIN dim_product p ON f.product_id = p.product_id
  JOIN dim_store s ON f.store_id = s.store_id
  GROUP BY p.product_name, s.store_name
), pt AS (
  SELECT product_name, SUM(total_sales) AS product_sales FROM ps GROUP BY product_name
)
SELECT ps.product_name, ps.store_name, ps.total_sales, pt.product_sales,
       CASE WHEN pt.product_sales <> 0
            THEN CAST(ps.total_sales AS DOUBLE) / CAST(pt.product_sales AS DOUBLE) END AS share
FROM ps JOIN pt ON ps.product_name IS NOT DISTINCT FROM pt.product_name
