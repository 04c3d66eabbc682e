WITH usable AS (
  SELECT customer_id, sale_id, total_sale_amount,
         try_strptime(lpad(CAST(time_id AS VARCHAR), 8, '0'), '%Y%m%d')::DATE AS d
  FROM fact_sales WHERE customer_id IS NOT NULL
), measures AS (
  SELECT customer_id, CAST(DATE '2023-01-01' - MAX(d) AS INTEGER) AS recency_days,
         COUNT(DISTINCT sale_id) AS frequency, COALESCE(SUM(total_sale_amount), 0) AS monetary
  FROM usable WHERE d IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(6 - NTILE(5) OVER (ORDER BY recency_days, customer_id) AS INTEGER) AS r_score,
       CAST(NTILE(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
       CAST(NTILE(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
FROM measures
