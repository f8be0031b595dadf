SELECT c.customer_id, c.city, count(b.customer_id) AS bookings_total,
       count(*) FILTER (status = 'completed') AS bookings_completed,
       count(*) FILTER (status = 'canceled') AS bookings_canceled,
       coalesce(sum(price) FILTER (status = 'completed'), 0)::DECIMAL(20, 2) AS revenue,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
       count(DISTINCT b.city) AS cities_booked,
       (SELECT channel FROM current_bookings own
        WHERE own.customer_id = c.customer_id AND channel IS NOT NULL
        GROUP BY channel ORDER BY count(*) DESC, channel LIMIT 1) AS usual_channel
FROM current_customers c LEFT JOIN current_bookings b ON b.customer_id = c.customer_id
WHERE c.customer_id IS NOT NULL
GROUP BY c.customer_id, c.city
