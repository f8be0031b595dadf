SELECT date, d.city, bookings_total, count(worker_id) AS active_workers,
       count(*) FILTER (worker_type = 'live_in') AS live_in_workers,
       bookings_total / nullif(active_workers, 0) AS bookings_per_worker
FROM city_day_counts d
LEFT JOIN (FROM worker_versions WHERE is_active) v
       ON v.city = d.city AND valid_from <= date AND coalesce(valid_to, 'infinity') > date
GROUP BY 1, 2, 3
