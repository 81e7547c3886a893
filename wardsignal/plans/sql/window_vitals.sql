-- The count, mean and latest value of each vital in each window.
-- uses: window_readings
SELECT anchor_id, label, vital, count(number) AS readings, avg(number) AS mean_value,
    max(event_end_dt_tm) AS recent_ms, avg(DISTINCT number) FILTER (age = 1) AS recent_value
FROM (
    SELECT *, rank() OVER (PARTITION BY anchor_id, vital ORDER BY event_end_dt_tm DESC) AS age
    FROM window_readings
)
GROUP BY ALL
