SELECT 'dim_customer' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, SUM(n) AS copies, COUNT(*) AS versions
FROM (SELECT customer_id, customer_name, customer_address, customer_email, customer_phone, COUNT(*) AS n FROM dim_customer GROUP BY customer_id, customer_name, customer_address, customer_email, customer_phone)
GROUP BY customer_id HAVING SUM(n) >= 2
UNION ALL
SELECT 'dim_product' AS table_name, CAST(product_id AS VARCHAR) AS key_value, SUM(n) AS copies, COUNT(*) AS versions
FROM (SELECT product_id, product_name, product_category, product_subcategory, product_price, product_description, COUNT(*) AS n FROM dim_product GROUP BY product_id, product_name, product_category, product_subcategory, product_price, product_description)
GROUP BY product_id HAVING SUM(n) >= 2
UNION ALL
SELECT 'dim_store' AS table_name, CAST(store_id AS VARCHAR) AS key_value, SUM(n) AS copies, COUNT(*) AS versions
FROM (SELECT store_id, store_name, store_location, COUNT(*) AS n FROM dim_store GROUP BY store_id, store_name, store_location)
GROUP BY store_id HAVING SUM(n) >= 2
UNION ALL
SELECT 'dim_time' AS table_name, CAST(time_id AS VARCHAR) AS key_value, SUM(n) AS copies, COUNT(*) AS versions
FROM (SELECT time_id, cal_date, year, quarter, month, day, day_of_week, day_name, is_weekend, COUNT(*) AS n FROM dim_time GROUP BY time_id, cal_date, year, quarter, month, day, day_of_week, day_name, is_weekend)
GROUP BY time_id HAVING SUM(n) >= 2
