SELECT * FROM booking_facts
