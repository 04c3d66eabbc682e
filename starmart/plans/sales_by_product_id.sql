WITH s AS (
  SELECT product_id, SUM(total_sale_amount) AS total_sales, COUNT(*) AS sale_rows
  FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id
), d AS (
  SELECT product_id, COUNT(*) AS stored_rows FROM dim_product GROUP BY product_id
)
SELECT s.product_id, s.total_sales, s.sale_rows, COALESCE(d.stored_rows, 0) AS stored_rows
FROM s LEFT JOIN d ON s.product_id = d.product_id
ORDER BY s.total_sales DESC NULLS LAST, s.product_id
