-- Applies the batches one after the other, keeping the whole table at every step.
WITH RECURSIVE batches AS (
    SELECT dense_rank() OVER (ORDER BY batch_no) AS step,
           struct_pack(booking_id, customer_id, worker_id, city, channel, status, price,
                       requested_at, assigned_at, completed_at, canceled_at, updated_at) AS booking
    FROM booking_changes
    QUALIFY booking_id IS NULL OR row_number() OVER (
        PARTITION BY batch_no, booking_id ORDER BY updated_at DESC, change_id DESC) = 1
),
states (step, booking) AS (
    SELECT 0::BIGINT, raw_bookings FROM raw_bookings
    UNION ALL (
        SELECT s.step + 1, if(b.booking.updated_at >= s.booking.updated_at, b.booking, s.booking)
        FROM states s
        LEFT JOIN batches b ON b.step = s.step + 1 AND b.booking.booking_id = s.booking.booking_id
        WHERE s.step < (SELECT max(step) FROM batches)
        UNION ALL
        SELECT step, booking
        FROM batches b ANTI JOIN states s ON b.booking.booking_id = s.booking.booking_id
        WHERE step = (SELECT max(step) + 1 FROM states)
    )
)
SELECT step, unnest(booking) FROM states
