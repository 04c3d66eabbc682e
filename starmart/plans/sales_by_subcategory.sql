SELECT p.product_category AS category, p.product_subcategory AS subcategory,
       SUM(f.total_sale_amount) AS total_sales, COUNT(*) AS sale_rows
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_category, p.product_subcategory
ORDER BY total_sales DESC NULLS LAST, category ASC NULLS LAST, subcategory ASC NULLS LAST
