SELECT 'all_fact_sales' AS report, COUNT(*) AS rows_written FROM fact_sales
UNION ALL
SELECT 'sales_by_product', COUNT(*) FROM (
  SELECT p.product_name FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY p.product_name)
UNION ALL
SELECT 'sales_by_customer', COUNT(*) FROM (
  SELECT c.customer_name FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY c.customer_name)
UNION ALL
SELECT 'sales_by_year', COUNT(*) FROM (
  SELECT t.year FROM fact_sales f JOIN dim_time t ON f.time_id = t.time_id GROUP BY t.year)
UNION ALL
SELECT 'sales_by_month', COUNT(*) FROM (
  SELECT t.month FROM fact_sales f JOIN dim_time t ON f.time_id = t.time_id WHERE t.year = 2021 GROUP BY t.month)
UNION ALL
SELECT 'sales_by_product_store', COUNT(*) FROM (
  SELECT p.product_name, s.store_name FROM fact_sales f
  JOIN dim_product p ON f.product_id = p.product_id JOIN dim_store s ON f.store_id = s.store_id
  GROUP BY p.product_name, s.store_name)
UNION ALL
SELECT 'top_products', LEAST(COUNT(*), 10) FROM (
  SELECT p.product_name FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY p.product_name)
UNION ALL
SELECT 'sales_by_category', COUNT(*) FROM (
  SELECT p.product_category FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY p.product_category)
