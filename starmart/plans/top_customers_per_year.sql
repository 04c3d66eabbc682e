WITH y AS (
  SELECT t.year, c.customer_name, SUM(f.total_sale_amount) AS total_sales
  FROM fact_sales f
  JOIN dim_customer c ON f.customer_id = c.customer_id
  JOIN dim_time t ON f.time_id = t.time_id
  GROUP BY t.year, c.customer_name
  HAVING SUM(f.total_sale_amount) IS NOT NULL
), r AS (
  SELECT year, customer_name, total_sales,
         ROW_NUMBER() OVER (PARTITION BY year ORDER BY total_sales DESC, customer_name ASC NULLS LAST) AS rank
  FROM y
)
SELECT year, CAST(rank AS INTEGER) AS rank, customer_name, total_sales FROM r WHERE rank <= 5
