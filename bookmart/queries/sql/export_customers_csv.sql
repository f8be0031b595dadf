SELECT nullif(nullif(COLUMNS(* EXCLUDE (created_at, updated_at)), ''), 'NA'), created_at, updated_at
FROM current_customers
