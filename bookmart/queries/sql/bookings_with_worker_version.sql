SELECT booking_id, b.worker_id, assigned_at, valid_from, worker_type, v.city AS worker_city,
       is_active AS worker_is_active
FROM current_bookings b
LEFT JOIN worker_versions v ON v.worker_id = b.worker_id AND valid_from <= assigned_at
                           AND coalesce(valid_to, 'infinity') > assigned_at
