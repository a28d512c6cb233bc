-- The five newest evaluations of each non-null driver id, with captions.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY evaluated_at DESC, evaluation_id DESC)::BIGINT AS recency,
         (maintenance_cost + fleet_availability + production_targets + work_safety
          + checklist_completion + maintenance_knowledge + communication)::DOUBLE / 7 AS mean_score
  FROM evaluations WHERE driver_id IS NOT NULL
)
SELECT driver_id, recency, evaluation_id, mean_score, printf('%.1f', mean_score) AS mean_text,
       nullif(comment, '') AS comment_text, evaluator,
       strftime(evaluated_at, '%d/%m/%Y %H:%M') AS evaluated_text,
       '⭐ ' || printf('%.1f', mean_score) || ' - ' || strftime(evaluated_at, '%d/%m/%Y %H:%M')
         || ' - por ' || coalesce(evaluator, 'None') AS caption
FROM r WHERE recency <= 5
