SELECT c.customer_name, SUM(f.total_sale_amount) AS total_sales
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.customer_name
ORDER BY total_sales DESC NULLS LAST, c.customer_name ASC NULLS LAST
