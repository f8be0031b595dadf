-- Builds the metrics and anomalies anew from the whole table after every batch.
WITH runs AS (
    SELECT batch_no, max(received_at)::DATE AS run_date,
           row_number() OVER (ORDER BY batch_no) AS step
    FROM booking_changes
    GROUP BY batch_no
),
bookings AS (
    SELECT step, requested_at::DATE AS date, city
    FROM bookings_by_step
    QUALIFY row_number() OVER (
        PARTITION BY step, trim(booking_id, ' ')
        ORDER BY updated_at DESC, trim(customer_id, ' ') DESC, trim(worker_id, ' ') DESC, city DESC,
                 channel DESC, lower(status) DESC, price DESC, requested_at DESC
    ) = 1
),
flagged AS (
    SELECT step, date, city, bookings_total,
           stddev_samp(bookings_total) OVER baseline AS sd30,
           (bookings_total - avg(bookings_total) OVER baseline) / nullif(sd30, 0) AS zscore
    FROM (SELECT *, count(*) AS bookings_total FROM bookings GROUP BY ALL)
    LEFT JOIN raw_weather USING (city, date)
    WINDOW baseline AS (PARTITION BY step, city ORDER BY date ROWS 30 PRECEDING EXCLUDE CURRENT ROW)
    QUALIFY sd30 > 1e-9 AND round(abs(zscore), 11) >= 3
)
SELECT batch_no,
       row_number() OVER (
           PARTITION BY batch_no ORDER BY date DESC, round(abs(zscore), 6) DESC, city, zscore DESC
       ) AS alert_rank,
       run_date, date, city, bookings_total, zscore,
       batch_no = min(batch_no) OVER (PARTITION BY date, city) AS is_new,
       EXISTS (
           FROM flagged latest
           WHERE latest.step = (SELECT max(step) FROM runs)
             AND latest.date = alert.date AND latest.city IS NOT DISTINCT FROM alert.city
       ) AS is_confirmed
FROM flagged alert JOIN runs USING (step)
WHERE date >= run_date - 2
