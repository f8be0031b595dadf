SELECT * FROM loaded_bookings
