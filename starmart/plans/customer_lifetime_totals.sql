SELECT customer_id, COUNT(*) AS sale_rows, COUNT(DISTINCT sale_id) AS sales,
       SUM(total_sale_amount) AS total_sales, SUM(quantity_sold) AS quantity,
       MIN(time_id) AS first_time_id, MAX(time_id) AS last_time_id
FROM fact_sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id
