WITH names AS (
  SELECT 'dim_product' AS table_name, product_name AS name, product_id AS id FROM dim_product WHERE product_name IS NOT NULL
  UNION ALL
  SELECT 'dim_customer', customer_name, customer_id FROM dim_customer WHERE customer_name IS NOT NULL
), ids AS (
  SELECT table_name, name, COUNT(DISTINCT id) AS ids,
         lower(regexp_replace(trim(name), ' +', ' ', 'g')) AS norm
  FROM names GROUP BY table_name, name
), variants AS (
  SELECT table_name, norm, COUNT(*) AS variants FROM ids GROUP BY table_name, norm
)
SELECT i.table_name, i.name, i.ids, v.variants
FROM ids i JOIN variants v ON i.table_name = v.table_name AND i.norm = v.norm
WHERE i.ids >= 2
