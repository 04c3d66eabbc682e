SELECT DISTINCT * FROM dim_time
