SELECT requested_date AS date, city, count(*) AS bookings_total
FROM booking_facts
WHERE requested_date IS NOT NULL AND city IS NOT NULL
GROUP BY ALL
