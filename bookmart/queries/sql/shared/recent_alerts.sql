SELECT row_number() OVER (ORDER BY date DESC, round(abs(zscore), 6) DESC, city, zscore DESC)
           AS alert_rank,
       date, city, bookings_total, zscore
FROM daily_scores
WHERE is_anomaly AND date >= '2025-06-28'
