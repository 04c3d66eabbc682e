WITH latest AS (
  SELECT product_id, store_id, inventory_id, stock_level, last_updated FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id, store_id ORDER BY last_updated DESC, inventory_id DESC) AS rn
    FROM fact_inventory WHERE last_updated IS NOT NULL) WHERE rn = 1
), sold AS (
  SELECT l.product_id, l.store_id, SUM(f.quantity_sold) AS units
  FROM latest l JOIN fact_sales f ON f.product_id = l.product_id AND f.store_id = l.store_id
  WHERE try_strptime(lpad(CAST(f.time_id AS VARCHAR), 8, '0'), '%Y%m%d')::DATE
        BETWEEN l.last_updated - INTERVAL 89 DAY AND l.last_updated
  GROUP BY l.product_id, l.store_id
)
SELECT l.product_id, l.store_id, l.stock_level, COALESCE(s.units, 0) AS units_sold,
       COALESCE(s.units, 0) / 90.0 AS daily_rate,
       CASE WHEN COALESCE(s.units, 0) <> 0 THEN l.stock_level / (COALESCE(s.units, 0) / 90.0) END AS days_of_cover
FROM latest l LEFT JOIN sold s ON l.product_id = s.product_id AND l.store_id = s.store_id
