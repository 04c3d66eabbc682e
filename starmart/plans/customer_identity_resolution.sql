WITH RECURSIVE normalized AS (
  SELECT customer_id,
         CASE WHEN length(lower(trim(customer_email))) > 0 THEN 'e:' || lower(trim(customer_email)) END AS email_key,
         regexp_replace(split_part(customer_phone, ' x', 1), '[^0-9]', '', 'g') AS digits
  FROM dim_customer
), links AS (
  SELECT DISTINCT customer_id, email_key AS via FROM normalized WHERE email_key IS NOT NULL
  UNION
  SELECT DISTINCT customer_id,
         'p:' || CASE WHEN length(digits) = 11 AND starts_with(digits, '1') THEN substr(digits, 2) ELSE digits END
  FROM normalized
  WHERE length(CASE WHEN length(digits) = 11 AND starts_with(digits, '1') THEN substr(digits, 2) ELSE digits END) >= 7
), edges AS (
  SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM links a JOIN links b ON a.via = b.via
), reach(src, dst) AS (
  SELECT DISTINCT customer_id, customer_id FROM dim_customer
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT src AS customer_id, MIN(dst) AS cluster_id, COUNT(DISTINCT dst) AS cluster_size
FROM reach GROUP BY src
