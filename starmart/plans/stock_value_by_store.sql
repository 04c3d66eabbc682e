WITH latest AS (
  SELECT product_id, store_id, inventory_id, stock_level, last_updated FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id, store_id ORDER BY last_updated DESC, inventory_id DESC) AS rn
    FROM fact_inventory WHERE last_updated IS NOT NULL) WHERE rn = 1
), valued AS (
  SELECT l.store_id, SUM(l.stock_level * p.product_price) AS value
  FROM latest l JOIN dim_product p ON l.product_id = p.product_id
  GROUP BY l.store_id
)
SELECT l.store_id, COUNT(*) AS products, SUM(l.stock_level) AS units,
       CAST(COALESCE(MAX(v.value), 0) AS DECIMAL(38,2)) AS stock_value
FROM latest l LEFT JOIN valued v ON l.store_id = v.store_id
GROUP BY l.store_id
