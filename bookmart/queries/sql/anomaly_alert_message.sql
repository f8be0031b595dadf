SELECT count(*) AS anomaly_count,
       coalesce('Anomalies detected:' || chr(10) || string_agg(line, chr(10) ORDER BY alert_rank),
                'No anomalies in the last 2 day(s).') AS message,
       json_object('text', message)::VARCHAR AS payload
FROM (
    SELECT alert_rank, printf('- %s | %s | bookings=%d | z=%.2f', date::VARCHAR,
                              coalesce(city, 'None'), bookings_total,
                              round_even(round(zscore * 100, 8), 0) / 100) AS line
    FROM recent_alerts
)
