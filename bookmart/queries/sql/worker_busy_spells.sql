WITH jobs AS (
    SELECT worker_id, assigned_at, completed_at FROM current_bookings
    WHERE status = 'completed' AND worker_id IS NOT NULL AND completed_at > assigned_at
),
starts AS (
    SELECT DISTINCT worker_id, assigned_at AS spell_start FROM jobs j
    ANTI JOIN jobs e ON e.worker_id = j.worker_id AND e.assigned_at < j.assigned_at
                    AND e.completed_at >= j.assigned_at
),
loads AS (
    SELECT *, (SELECT count(*) FROM jobs o
               WHERE o.worker_id = j.worker_id AND o.assigned_at <= j.assigned_at
                 AND o.completed_at > j.assigned_at) AS running
    FROM jobs j
)
SELECT j.worker_id, spell_start, max(completed_at) AS spell_end, count(*) AS job_count,
       max(running) AS peak_jobs
FROM loads j ASOF JOIN starts s ON s.worker_id = j.worker_id AND j.assigned_at >= s.spell_start
GROUP BY ALL
