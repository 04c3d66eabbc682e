SELECT p.product_category AS category, SUM(f.total_sale_amount) AS "totalSales"
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_category
ORDER BY "totalSales" DESC NULLS LAST, category ASC NULLS LAST
