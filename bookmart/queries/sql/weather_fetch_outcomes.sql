SELECT response_id, calls.city, fetched_at, outcome, count(day_no) AS day_count,
       count(day_no) - count(date) AS bad_dates, min(date) AS first_date, max(date) AS last_date
FROM response_outcomes calls LEFT JOIN response_readings USING (response_id)
GROUP BY ALL
