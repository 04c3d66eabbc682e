SELECT p.product_name, s.store_name, SUM(f.total_sale_amount) AS total_sales
FROM fact_sales f
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_store s ON f.store_id = s.store_id
GROUP BY p.product_name, s.store_name
ORDER BY total_sales DESC NULLS LAST, p.product_name ASC NULLS LAST, s.store_name ASC NULLS LAST
