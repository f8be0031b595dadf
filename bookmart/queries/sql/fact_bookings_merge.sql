WITH staged AS (
    SELECT * EXCLUDE (change_id, batch_no, received_at) FROM (
        SELECT * REPLACE (trim(booking_id, ' ') AS booking_id, trim(worker_id, ' ') AS worker_id,
                          trim(customer_id, ' ') AS customer_id, lower(status) AS status)
        FROM booking_changes
    )
    QUALIFY row_number() OVER (
        PARTITION BY booking_id
        ORDER BY updated_at DESC, customer_id DESC, worker_id DESC, city DESC, channel DESC,
                 status DESC, price DESC, requested_at DESC, assigned_at DESC, completed_at DESC,
                 canceled_at DESC
    ) = 1
)
SELECT *,
       date_diff('minute', requested_at, assigned_at) AS minutes_to_assign,
       date_diff('minute', assigned_at, completed_at) AS minutes_to_complete,
       if(status = 'completed', 1, 0) AS is_completed,
       if(status = 'canceled', 1, 0) AS is_canceled,
       requested_at::DATE AS requested_date
FROM (FROM staged UNION ALL FROM current_bookings ANTI JOIN staged USING (booking_id))
