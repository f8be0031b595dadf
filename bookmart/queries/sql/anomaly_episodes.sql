WITH days AS (SELECT *, if(zscore > 0, 'surge', 'drop') AS direction FROM anomalous_days),
starts AS (
    SELECT city, direction, date AS start_date FROM days d
    ANTI JOIN days p ON p.city = d.city AND p.direction = d.direction AND p.date = d.date - 1
)
SELECT d.city, start_date, max(date) AS end_date, d.direction, count(*) AS day_count,
       sum(bookings_total)::BIGINT AS bookings_total,
       sum(bookings_total - ma30) AS excess_bookings, arg_max(zscore, abs(zscore)) AS peak_zscore
FROM days d ASOF JOIN starts s ON s.city = d.city AND s.direction = d.direction
                              AND d.date >= s.start_date
GROUP BY ALL
