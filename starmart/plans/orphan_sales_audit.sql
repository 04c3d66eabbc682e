SELECT 'product' AS dimension, f.product_id AS key_value, COUNT(*) AS sale_rows, SUM(f.total_sale_amount) AS total_sales
FROM fact_sales f
WHERE f.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id)
GROUP BY f.product_id
UNION ALL
SELECT 'customer', f.customer_id, COUNT(*), SUM(f.total_sale_amount)
FROM fact_sales f
WHERE f.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id)
GROUP BY f.customer_id
UNION ALL
SELECT 'store', CAST(f.store_id AS VARCHAR), COUNT(*), SUM(f.total_sale_amount)
FROM fact_sales f
WHERE f.store_id IS NULL OR NOT EXISTS (SELECT 1 FROM dim_store d WHERE d.store_id = f.store_id)
GROUP BY f.store_id
UNION ALL
SELECT 'time', CAST(f.time_id AS VARCHAR), COUNT(*), SUM(f.total_sale_amount)
FROM fact_sales f
WHERE f.time_id IS NULL OR NOT EXISTS (SELECT 1 FROM dim_time d WHERE d.time_id = f.time_id)
GROUP BY f.time_id
