SELECT p.product_category AS category, t.year, t.month,
       SUM(f.total_sale_amount) AS total_sales, COUNT(*) AS sale_rows
FROM fact_sales f
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_time t ON f.time_id = t.time_id
GROUP BY p.product_category, t.year, t.month
ORDER BY t.year, t.month, category NULLS FIRST
