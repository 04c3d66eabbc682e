WITH readings AS (
  SELECT product_id, store_id, last_updated AS day, arg_max(stock_level, inventory_id) AS stock_level
  FROM fact_inventory WHERE stock_level IS NOT NULL AND last_updated IS NOT NULL
  GROUP BY product_id, store_id, last_updated
), starts AS (
  SELECT *, LAG(stock_level) OVER (PARTITION BY product_id, store_id ORDER BY day) AS previous FROM readings
), periods AS (
  SELECT s.product_id, s.store_id, s.day AS start_day,
         (SELECT MIN(r.day) FROM readings r
          WHERE r.product_id IS NOT DISTINCT FROM s.product_id AND r.store_id IS NOT DISTINCT FROM s.store_id
            AND r.day > s.day AND r.stock_level > 0) AS end_day
  FROM starts s WHERE s.stock_level <= 0 AND (s.previous IS NULL OR s.previous > 0)
)
SELECT p.product_id, p.store_id, p.start_day, p.end_day, date_diff('day', p.start_day, p.end_day) AS days,
       COALESCE(SUM(f.quantity_sold), 0) AS units_sold
FROM periods p
LEFT JOIN fact_sales f ON f.product_id = p.product_id AND f.store_id = p.store_id
  AND try_strptime(lpad(CAST(f.time_id AS VARCHAR), 8, '0'), '%Y%m%d')::DATE >= p.start_day
  AND (p.end_day IS NULL OR try_strptime(lpad(CAST(f.time_id AS VARCHAR), 8, '0'), '%Y%m%d')::DATE < p.end_day)
GROUP BY p.product_id, p.store_id, p.start_day, p.end_day
