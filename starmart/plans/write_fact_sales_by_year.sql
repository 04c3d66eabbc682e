SELECT CAST(floor(time_id / 10000) AS INTEGER) AS sale_year, COUNT(*) AS rows
FROM fact_sales GROUP BY floor(time_id / 10000)
