WITH offered AS (
    SELECT booking_id, status, completed_at, canceled_at, updated_at FROM booking_changes
    QUALIFY booking_id IS NULL
         OR row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC, change_id DESC) = 1
)
SELECT s.* REPLACE (
    if(o.updated_at >= s.updated_at, o.status, s.status) AS status,
    if(o.updated_at >= s.updated_at, o.completed_at, s.completed_at) AS completed_at,
    if(o.updated_at >= s.updated_at, o.canceled_at, s.canceled_at) AS canceled_at,
    if(o.updated_at >= s.updated_at, o.updated_at, s.updated_at) AS updated_at
)
FROM raw_bookings s LEFT JOIN offered o ON o.booking_id = s.booking_id
UNION ALL BY NAME
SELECT * FROM offered ANTI JOIN raw_bookings USING (booking_id)
