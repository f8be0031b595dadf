SELECT *, action = 'update' AND count(*) OVER (PARTITION BY booking_id, action) > 1 AS is_conflict
FROM (
    SELECT change_id, c.booking_id, count(s.booking_id) AS stored_rows,
           count(*) FILTER (s.updated_at <= c.updated_at) AS would_update,
           CASE WHEN stored_rows = 0 THEN 'insert'
                WHEN would_update > 0 THEN 'update'
                WHEN c.updated_at IS NULL OR count(s.updated_at) = 0 THEN 'blocked'
                ELSE 'stale'
           END AS action
    FROM booking_changes c LEFT JOIN raw_bookings s ON s.booking_id = c.booking_id
    GROUP BY change_id, c.booking_id, c.updated_at
)
