-- Runs of days without cover, found day by day: every covered day of every customer is listed.
WITH /*policies*/,
spans AS (
  SELECT user_id, CAST(buy_ts AS DATE) AS first_day, CASE WHEN status = 'lapsed' THEN elapse_date END AS end_day
  FROM clean_policies
  WHERE user_id IS NOT NULL AND buy_ts IS NOT NULL
    AND (status = 'in_force' OR (status = 'lapsed' AND elapse_date > CAST(buy_ts AS DATE)))
),
horizon AS (SELECT greatest(max(first_day), max(end_day)) + 1 AS last_day FROM spans),
covered AS (
  SELECT DISTINCT user_id, unnest(generate_series(first_day, coalesce(end_day - 1, last_day), INTERVAL 1 DAY))::DATE AS day
  FROM spans, horizon
),
steps AS (SELECT user_id, day, lead(day) OVER (PARTITION BY user_id ORDER BY day) AS next_day FROM covered)
SELECT user_id, day + 1 AS gap_start, next_day - 1 AS gap_end, CAST(next_day - day - 1 AS INTEGER) AS days
FROM steps, horizon
WHERE next_day > day + 1 OR (next_day IS NULL AND day < last_day)
