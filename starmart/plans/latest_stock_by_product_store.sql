SELECT product_id, store_id, inventory_id, stock_level, last_updated FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id, store_id ORDER BY last_updated DESC, inventory_id DESC) AS rn
    FROM fact_inventory WHERE last_updated IS NOT NULL) WHERE rn = 1
