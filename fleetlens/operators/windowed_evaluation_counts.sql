-- Hourly windows of submission time: on-time and late distinct submissions, on-time valid mean.
WITH s AS (SELECT *, date_trunc('hour', submitted_at) AS ws FROM evaluation_submissions
           QUALIFY row_number() OVER (PARTITION BY seq) = 1),
f AS (SELECT *, received_at > ws + INTERVAL 2 HOUR AS late,
             coalesce(maintenance_cost BETWEEN 1 AND 5 AND fleet_availability BETWEEN 1 AND 5
               AND production_targets BETWEEN 1 AND 5 AND work_safety BETWEEN 1 AND 5
               AND checklist_completion BETWEEN 1 AND 5 AND maintenance_knowledge BETWEEN 1 AND 5
               AND communication BETWEEN 1 AND 5, false) AS valid,
             maintenance_cost + fleet_availability + production_targets + work_safety
               + checklist_completion + maintenance_knowledge + communication AS p
      FROM s)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end,
       count(*) FILTER (WHERE NOT late)::BIGINT AS submission_count,
       count(*) FILTER (WHERE late)::BIGINT AS late_count,
       sum(p) FILTER (WHERE NOT late AND valid)::DOUBLE / (7 * count(*) FILTER (WHERE NOT late AND valid)) AS mean_score
FROM f GROUP BY ws
