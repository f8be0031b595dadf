-- Walks through each city's days, carrying the counts of the last 30 that were not flagged.
WITH RECURSIVE days AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY date) AS place FROM city_day_counts
),
walk AS (
    SELECT *, []::BIGINT[] AS baseline, false AS is_anomaly FROM days WHERE place = 1
    UNION ALL
    SELECT *, len(baseline) >= 7 AND list_stddev_samp(baseline) > 1e-9
              AND round(abs(bookings_total - list_avg(baseline)) / list_stddev_samp(baseline), 11)
                  >= 3
    FROM (
        SELECT days.*, if(is_anomaly, baseline, ([walk.bookings_total] || baseline)[:30]) baseline
        FROM walk JOIN days ON days.city = walk.city AND days.place = walk.place + 1
    )
)
SELECT date, city, bookings_total, len(baseline)::INTEGER AS baseline_days,
       list_avg(baseline) AS ma30, list_stddev_samp(baseline) AS sd30,
       if(sd30 > 1e-9, (bookings_total - ma30) / sd30, 0) AS zscore, is_anomaly
FROM walk
