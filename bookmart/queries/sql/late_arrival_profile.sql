WITH changes AS (
    SELECT change_id, batch_no, trim(booking_id, ' ') AS id, updated_at,
           floor(date_diff('microsecond', updated_at, received_at) / 1e6)::BIGINT AS lag_seconds
    FROM booking_changes
)
SELECT batch_no, count(*) AS change_count, max(lag_seconds) AS max_lag_seconds,
       count(*) FILTER (lag_seconds > 3600) AS over_1h,
       count(*) FILTER (lag_seconds > 259200) AS over_3d,
       count(*) FILTER (is_repeated) AS repeated_changes,
       count(*) FILTER (is_overtaken) AS out_of_order_changes
FROM (
    SELECT *,
           EXISTS (FROM changes p WHERE p.id = c.id AND p.change_id < c.change_id
                                    AND p.updated_at = c.updated_at) AS is_repeated,
           EXISTS (FROM changes p WHERE p.id = c.id AND p.change_id < c.change_id
                                    AND p.updated_at > c.updated_at) AS is_overtaken
    FROM changes c
)
GROUP BY batch_no
