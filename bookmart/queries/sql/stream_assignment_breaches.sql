SELECT booking_id, city, requested_at, requested_at + INTERVAL 8 HOUR AS deadline_at,
       ended_at IS NULL AS is_waiting,
       date_diff('microsecond', requested_at, waited_until) // 1000000 AS waited_seconds
FROM (
    SELECT *, least(assigned_at, completed_at, canceled_at) AS ended_at,
           coalesce(ended_at, (SELECT max(received_at) FROM booking_changes)) AS waited_until
    FROM bookings_after_changes
)
WHERE waited_until > deadline_at
