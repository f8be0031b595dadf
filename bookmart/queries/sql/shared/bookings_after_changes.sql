SELECT *, requested_at::DATE AS date FROM (
    SELECT * REPLACE (trim(booking_id, ' ') AS booking_id, trim(customer_id, ' ') AS customer_id,
                      trim(worker_id, ' ') AS worker_id, lower(status) AS status)
    FROM (FROM raw_bookings
          UNION ALL SELECT * EXCLUDE (change_id, batch_no, received_at) FROM booking_changes)
)
QUALIFY row_number() OVER (
    PARTITION BY booking_id
    ORDER BY updated_at DESC, customer_id DESC, worker_id DESC, city DESC, channel DESC,
             status DESC, price DESC, requested_at DESC, assigned_at DESC, completed_at DESC,
             canceled_at DESC
) = 1
