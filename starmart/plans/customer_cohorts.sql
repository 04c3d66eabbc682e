WITH usable AS (
  SELECT customer_id, total_sale_amount,
         date_trunc('month', try_strptime(lpad(CAST(time_id AS VARCHAR), 8, '0'), '%Y%m%d'))::DATE AS m
  FROM fact_sales WHERE customer_id IS NOT NULL
), monthly AS (
  SELECT customer_id, m, SUM(total_sale_amount) AS amount FROM usable WHERE m IS NOT NULL GROUP BY customer_id, m
), firsts AS (
  SELECT customer_id, MIN(m) AS cohort_month FROM monthly GROUP BY customer_id
)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, x.m) AS INTEGER) AS months_since,
       COUNT(*) AS customers, SUM(x.amount) AS revenue
FROM monthly x JOIN firsts f ON x.customer_id = f.customer_id
GROUP BY f.cohort_month, date_diff('month', f.cohort_month, x.m)
