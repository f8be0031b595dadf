-- The second build must give what a first one would make of the loaded table.
SELECT *,
       date_diff('minute', requested_at, assigned_at) AS minutes_to_assign,
       date_diff('minute', assigned_at, completed_at) AS minutes_to_complete,
       if(status = 'completed', 1, 0) AS is_completed,
       if(status = 'canceled', 1, 0) AS is_canceled,
       requested_at::DATE AS requested_date
FROM bookings_after_load
