SELECT GROUPING(p.product_category) = 0 AS by_category, GROUPING(s.store_name) = 0 AS by_store,
       GROUPING(t.year) = 0 AS by_month, p.product_category AS category, s.store_name, t.year, t.month,
       SUM(f.total_sale_amount) AS total_sales, COUNT(DISTINCT f.sale_id) AS sales,
       COUNT(DISTINCT f.customer_id) AS customers
FROM fact_sales f
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_store s ON f.store_id = s.store_id
JOIN dim_time t ON f.time_id = t.time_id
GROUP BY GROUPING SETS ((), (p.product_category), (s.store_name), (t.year, t.month),
  (p.product_category, s.store_name), (p.product_category, t.year, t.month), (s.store_name, t.year, t.month),
  (p.product_category, s.store_name, t.year, t.month))
