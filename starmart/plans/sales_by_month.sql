SELECT t.month, SUM(f.total_sale_amount) AS total_sales
FROM fact_sales f JOIN dim_time t ON f.time_id = t.time_id
WHERE t.year = 2021
GROUP BY t.month
ORDER BY t.month
