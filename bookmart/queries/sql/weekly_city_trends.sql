WITH weeks AS (
    SELECT city, date_trunc('week', requested_date)::DATE AS week_start, count(*) AS bookings_total,
           coalesce(sum(price) FILTER (status = 'completed'), 0)::DECIMAL(20, 2) AS revenue
    FROM booking_facts
    WHERE requested_date IS NOT NULL AND city IS NOT NULL
    GROUP BY 1, 2
)
SELECT w.*, coalesce(p.bookings_total, 0) AS previous_total,
       100 * (w.bookings_total - p.bookings_total) / p.bookings_total AS change_pct,
       sum(w.revenue) OVER (PARTITION BY w.city ORDER BY w.week_start)::DECIMAL(20, 2)
           AS running_revenue,
       rank() OVER (PARTITION BY w.week_start ORDER BY w.bookings_total DESC) AS city_rank
FROM weeks w LEFT JOIN weeks p ON p.city = w.city AND p.week_start = w.week_start - 7
