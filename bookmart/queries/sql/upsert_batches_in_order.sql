SELECT * EXCLUDE (step) FROM bookings_by_step QUALIFY step = max(step) OVER ()
