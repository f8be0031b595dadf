SELECT batch_no, count(*) AS change_count, count(*) - count(booking_id) AS null_booking_ids,
       count(*) - count(updated_at) AS null_updated_at,
       count(*) - count(requested_at) AS null_requested_at,
       count(*) FILTER (no_customer) AS unknown_customers,
       count(*) FILTER (no_worker) AS unknown_workers,
       count(*) FILTER (booking_id IS NULL OR updated_at IS NULL OR requested_at IS NULL
                        OR no_customer OR no_worker) AS failing_changes
FROM (
    SELECT *,
           customer_id IS NOT NULL AND NOT EXISTS (
               FROM current_customers k WHERE k.customer_id = trim(c.customer_id, ' ')
           ) AS no_customer,
           worker_id IS NOT NULL AND NOT EXISTS (
               FROM current_workers k WHERE k.worker_id = trim(c.worker_id, ' ')
           ) AS no_worker
    FROM booking_changes c
)
GROUP BY batch_no
