SELECT date_trunc('hour', updated_at) AS window_start,
       date_trunc('hour', updated_at) + INTERVAL 1 HOUR AS window_end,
       city, count(*) AS update_count,
       count(*) FILTER (status = 'completed') AS completed_updates,
       count(*) FILTER (status = 'canceled') AS canceled_updates,
       count(DISTINCT id) AS booking_count
FROM (
    SELECT DISTINCT trim(booking_id, ' ') AS id, updated_at, city, lower(status) AS status
    FROM booking_changes
    WHERE booking_id IS NOT NULL AND received_at <= updated_at + INTERVAL 72 HOUR
)
GROUP BY ALL
