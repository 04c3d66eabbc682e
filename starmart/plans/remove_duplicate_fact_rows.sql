SELECT DISTINCT * FROM fact_sales
