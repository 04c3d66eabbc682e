WITH g AS (
  SELECT t.day_of_week, t.day_name, t.is_weekend,
         SUM(f.total_sale_amount) AS total_sales, COUNT(*) AS sale_rows
  FROM fact_sales f JOIN dim_time t ON f.time_id = t.time_id
  GROUP BY t.day_of_week, t.day_name, t.is_weekend
)
SELECT day_of_week, day_name, is_weekend, total_sales, sale_rows,
       CASE WHEN SUM(total_sales) OVER () <> 0
            THEN CAST(total_sales AS DOUBLE) / CAST(SUM(total_sales) OVER () AS DOUBLE) END AS share
FROM g
ORDER BY day_of_week
