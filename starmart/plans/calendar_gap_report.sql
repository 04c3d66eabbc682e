SELECT DISTINCT t.time_id, t.cal_date, t.day_name
FROM dim_time t
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.time_id = t.time_id)
ORDER BY t.time_id
