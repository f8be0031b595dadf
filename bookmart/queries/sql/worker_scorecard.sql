SELECT w.worker_id, w.city, worker_type, count(b.worker_id) AS bookings_total,
       count(*) FILTER (status = 'completed') AS bookings_completed,
       count(*) FILTER (status = 'canceled') AS bookings_canceled,
       (20000 * bookings_completed // nullif(bookings_total, 0) + 1) // 2 / 100 AS fill_rate_pct,
       coalesce(sum(price) FILTER (status = 'completed'), 0)::DECIMAL(20, 2) AS revenue,
       avg(minutes_to_complete) AS avg_minutes_to_complete,
       rank() OVER (PARTITION BY w.city ORDER BY bookings_completed DESC) AS city_rank
FROM current_workers w LEFT JOIN booking_facts b ON b.worker_id = w.worker_id
WHERE w.worker_id IS NOT NULL
GROUP BY 1, 2, 3
