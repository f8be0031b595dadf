WITH offered AS (
    SELECT * EXCLUDE (change_id, batch_no, received_at) FROM booking_changes
    WHERE booking_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC, change_id DESC) = 1
)
SELECT unnest(if(offered.updated_at >= stored.updated_at, offered, stored))
FROM raw_bookings stored LEFT JOIN offered ON offered.booking_id = stored.booking_id
UNION ALL
SELECT * FROM offered ANTI JOIN raw_bookings USING (booking_id)
