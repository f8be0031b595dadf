SELECT * FROM (
    SELECT * REPLACE (trim(booking_id, ' ') AS booking_id, trim(worker_id, ' ') AS worker_id,
                      trim(customer_id, ' ') AS customer_id, lower(status) AS status)
    FROM loaded_bookings
)
QUALIFY row_number() OVER (
    PARTITION BY booking_id
    ORDER BY updated_at DESC, customer_id DESC, worker_id DESC, city DESC, channel DESC,
             status DESC, price DESC, requested_at DESC, assigned_at DESC, completed_at DESC,
             canceled_at DESC
) = 1
