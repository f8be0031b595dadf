WITH offered AS (
    SELECT * FROM delivered_bookings
    QUALIFY row_number() OVER (
        PARTITION BY booking_id
        ORDER BY updated_at DESC, customer_id DESC, worker_id DESC, city DESC, channel DESC,
                 status DESC, price DESC, requested_at DESC, assigned_at DESC, completed_at DESC,
                 canceled_at DESC
    ) = 1
)
SELECT unnest(if(offered.updated_at >= stored.updated_at, offered, stored))
FROM raw_bookings stored LEFT JOIN offered ON offered.booking_id = stored.booking_id
UNION ALL
SELECT * FROM delivered_bookings ANTI JOIN raw_bookings USING (booking_id)
