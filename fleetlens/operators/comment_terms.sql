-- Words in comments with the evaluations that have them and how these score.
WITH terms AS (
  SELECT evaluation_id,
         maintenance_cost + fleet_availability + production_targets + work_safety
           + checklist_completion + maintenance_knowledge + communication AS points,
         list_distinct(regexp_extract_all(lower(nfc_normalize(comment)), '[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*')) AS found
  FROM evaluations
  WHERE comment IS NOT NULL
), overall AS (
  SELECT sum(points) / (7.0 * count(*)) AS mean FROM terms WHERE len(found) > 0
)
SELECT term, count(*) AS evaluation_count, sum(points) / (7.0 * count(*)) AS mean_score,
       sum(points) / (7.0 * count(*)) - any_value(mean) AS difference
FROM (SELECT points, unnest(found) AS term FROM terms), overall
GROUP BY term
