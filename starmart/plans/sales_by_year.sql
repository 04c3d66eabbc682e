SELECT t.year, SUM(f.total_sale_amount) AS total_sales
FROM fact_sales f JOIN dim_time t ON f.time_id = t.time_id
GROUP BY t.year
ORDER BY t.year
