SELECT s.store_name, SUM(f.total_sale_amount) AS total_sales, COUNT(*) AS sale_rows
FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
GROUP BY s.store_name
ORDER BY total_sales DESC NULLS LAST, s.store_name ASC NULLS LAST
