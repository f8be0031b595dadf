SELECT * FROM (
    SELECT booking_id, unnest([
        if(status IN ('pending', 'completed', 'canceled'), NULL, 'unknown_status'),
        if(assigned_at < requested_at, 'assigned_before_request', NULL),
        if(completed_at < assigned_at, 'completed_before_assigned', NULL),
        if(status = 'completed' AND completed_at IS NULL
           OR status = 'canceled' AND canceled_at IS NULL, 'outcome_without_time', NULL),
        if(completed_at IS NOT NULL AND canceled_at IS NOT NULL, 'both_outcomes', NULL)
    ]) AS rule_name, city, requested_date
    FROM booking_facts
)
WHERE rule_name IS NOT NULL
