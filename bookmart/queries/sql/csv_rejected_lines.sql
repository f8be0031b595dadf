SELECT source_name, line_id, file_name, line_no, line_text, reason, bad_column
FROM csv_records
WHERE reason IS NOT NULL
