WITH bookings AS (
    SELECT *, date_trunc('month', requested_at)::DATE AS month FROM current_bookings
    WHERE customer_id IS NOT NULL AND requested_at IS NOT NULL
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month, first_channel) AS cohort_size
    FROM (
        SELECT customer_id, month AS cohort_month, channel AS first_channel FROM bookings
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY requested_at, booking_id NULLS FIRST) = 1
    )
)
SELECT cohort_month, first_channel,
       date_diff('month', cohort_month, month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(*) AS bookings_total,
       100 * active_customers / cohort_size AS retention_pct
FROM members JOIN bookings USING (customer_id)
GROUP BY 1, 2, 3, 4
