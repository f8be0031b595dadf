WITH versions AS (
    SELECT trim(booking_id, ' ') AS id, updated_at, lower(status) AS status FROM booking_changes
    WHERE booking_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY change_id DESC) = 1
),
spells AS (
    SELECT * FROM versions
    QUALIFY lag([status]) OVER (PARTITION BY id ORDER BY updated_at) IS DISTINCT FROM [status]
)
SELECT a.status AS from_status, b.status AS to_status, count(*) AS transition_count,
       count(DISTINCT a.id) AS booking_count,
       avg(date_diff('microsecond', a.updated_at, b.updated_at)) / 6e7 AS avg_minutes
FROM spells b ASOF JOIN spells a ON a.id = b.id AND b.updated_at > a.updated_at
GROUP BY ALL
