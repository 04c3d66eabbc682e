WITH m AS (
  SELECT t.year, t.month, SUM(f.total_sale_amount) AS month_sales
  FROM fact_sales f JOIN dim_time t ON f.time_id = t.time_id
  GROUP BY t.year, t.month
)
SELECT year, month, month_sales,
       SUM(month_sales) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_sales
FROM m
ORDER BY year, month
