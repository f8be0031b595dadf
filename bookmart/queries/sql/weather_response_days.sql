SELECT * FROM response_readings
