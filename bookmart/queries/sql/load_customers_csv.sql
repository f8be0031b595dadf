SELECT * FROM loaded_customers
