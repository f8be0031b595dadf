WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY date) AS place FROM city_day_counts
)
SELECT a.date, a.city, channel, count(*) FILTER (seen.place = d.place) AS channel_bookings,
       count(*) FILTER (seen.place < d.place) / least(d.place - 1, 30) AS channel_baseline,
       channel_bookings - channel_baseline AS excess_bookings, zscore
FROM anomalous_days a
JOIN days d USING (city, date)
JOIN days seen ON seen.city = a.city AND seen.place BETWEEN d.place - 30 AND d.place
JOIN booking_facts f ON f.city = seen.city AND f.requested_date = seen.date
GROUP BY a.date, a.city, channel, d.place, zscore
