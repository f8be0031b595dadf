SELECT date, city,
       count(*) FILTER (was) AS old_total, count(*) FILTER (NOT was) AS new_total,
       count(*) FILTER (was AND status = 'completed') AS old_completed,
       count(*) FILTER (NOT was AND status = 'completed') AS new_completed,
       count(*) FILTER (was AND status = 'canceled') AS old_canceled,
       count(*) FILTER (NOT was AND status = 'canceled') AS new_canceled
FROM (SELECT true AS was, requested_date AS date, city, status FROM booking_facts
      UNION ALL SELECT false, date, city, status FROM bookings_after_changes)
GROUP BY date, city
HAVING old_total <> new_total OR old_completed <> new_completed OR old_canceled <> new_canceled
