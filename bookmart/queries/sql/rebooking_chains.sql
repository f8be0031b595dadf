WITH RECURSIVE bookings AS (
    SELECT * FROM current_bookings
    WHERE booking_id IS NOT NULL AND customer_id IS NOT NULL AND requested_at IS NOT NULL
),
links AS (
    SELECT a.booking_id, b.booking_id AS next_booking_id, b.status AS next_status
    FROM bookings a JOIN bookings b
      ON b.customer_id = a.customer_id AND b.requested_at > a.requested_at
     AND b.requested_at > a.canceled_at AND b.requested_at <= a.canceled_at + INTERVAL 24 HOUR
    WHERE a.status = 'canceled'
    QUALIFY row_number() OVER (PARTITION BY a.booking_id ORDER BY b.requested_at, b.booking_id) = 1
),
walk (booking_id, customer_id, reached, status, hops) AS (
    SELECT booking_id, customer_id, booking_id, status, 0::BIGINT
    FROM bookings WHERE status = 'canceled'
    UNION ALL
    SELECT walk.booking_id, customer_id, next_booking_id, next_status, hops + 1
    FROM walk JOIN links ON links.booking_id = reached
)
SELECT booking_id, customer_id, next_booking_id, reached AS final_booking_id,
       status AS final_status, hops
FROM walk LEFT JOIN links USING (booking_id)
QUALIFY hops = max(hops) OVER (PARTITION BY booking_id)
