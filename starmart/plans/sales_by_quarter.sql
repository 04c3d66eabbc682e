SELECT t.year, t.quarter, SUM(f.total_sale_amount) AS total_sales, COUNT(*) AS sale_rows,
       SUM(f.quantity_sold) AS quantity
FROM fact_sales f JOIN dim_time t ON f.time_id = t.time_id
GROUP BY t.year, t.quarter
ORDER BY t.year, t.quarter
