SELECT city, channel, bookings_total, n AS timed_bookings,
       waits[(50 * n + 99) // 100] AS p50_minutes,
       waits[(90 * n + 99) // 100] AS p90_minutes,
       waits[(99 * n + 99) // 100] AS p99_minutes,
       100 * in_time / nullif(n, 0) AS within_8h_pct
FROM (
    SELECT city, channel, count(*) AS bookings_total, count(minutes_to_assign) AS n,
           list(minutes_to_assign ORDER BY minutes_to_assign) AS waits,
           count(*) FILTER (minutes_to_assign <= 480) AS in_time
    FROM booking_facts
    GROUP BY ALL
)
