WITH spans AS (
    SELECT city, requested_date AS opens, least(completed_at, canceled_at)::DATE AS outcome,
           if(outcome < opens, opens, outcome) AS closes
    FROM booking_facts
    WHERE requested_date IS NOT NULL
)
SELECT d.city, date, count(*) FILTER (opens = date) AS opened,
       count(*) FILTER (closes = date) AS closed,
       count(*) FILTER (opens <= date AND (closes IS NULL OR closes > date)) AS open_at_end
FROM (SELECT DISTINCT city, unnest([opens, closes]) AS date FROM spans) d
JOIN spans s ON s.city IS NOT DISTINCT FROM d.city
WHERE date IS NOT NULL
GROUP BY ALL
