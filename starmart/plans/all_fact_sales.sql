SELECT sale_id, product_id, store_id, customer_id, time_id, quantity_sold, total_sale_amount
FROM fact_sales
