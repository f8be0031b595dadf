SELECT CASE grouping(month_start, city, channel)
           WHEN 0 THEN 'month_city_channel' WHEN 1 THEN 'month_city' WHEN 2 THEN 'month_channel'
           WHEN 3 THEN 'month' ELSE 'all'
       END AS level_name,
       month_start, city, channel, count(*) AS bookings_total,
       sum(is_completed)::BIGINT AS bookings_completed,
       sum(is_canceled)::BIGINT AS bookings_canceled,
       count(DISTINCT customer_id) AS customer_count,
       (20000 * bookings_completed // bookings_total + 1) // 2 / 100 AS fill_rate_pct,
       coalesce(sum(price) FILTER (status = 'completed'), 0)::DECIMAL(20, 2) AS revenue
FROM (SELECT *, date_trunc('month', requested_date)::DATE AS month_start FROM booking_facts)
GROUP BY GROUPING SETS (
    (month_start, city, channel), (month_start, city), (month_start, channel), (month_start), ()
)
HAVING count(*) > 0
