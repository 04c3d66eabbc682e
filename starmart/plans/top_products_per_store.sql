WITH y AS (
  SELECT s.store_name, p.product_name, SUM(f.total_sale_amount) AS total_sales
  FROM fact_sales f
  JOIN dim_product p ON f.product_id = p.product_id
  JOIN dim_store s ON f.store_id = s.store_id
  GROUP BY s.store_name, p.product_name
  HAVING SUM(f.total_sale_amount) IS NOT NULL
), r AS (
  SELECT store_name, product_name, total_sales,
         ROW_NUMBER() OVER (PARTITION BY store_name ORDER BY total_sales DESC, product_name ASC NULLS LAST) AS rank
  FROM y
)
SELECT store_name, CAST(rank AS INTEGER) AS rank, product_name, total_sales FROM r WHERE rank <= 3
