-- Policies exposed and lapsing in each policy year, observed up to 2025-06-30.
WITH /*policies*/,
usable AS (
  SELECT pol_no, CAST(buy_ts AS DATE) AS buy, status, elapse_date FROM clean_policies
  WHERE buy_ts IS NOT NULL AND (status = 'in_force' OR (status = 'lapsed' AND elapse_date IS NOT NULL))
),
years AS (
  SELECT u.pol_no, u.status, u.elapse_date, k.k AS policy_year,
         CAST(u.buy + to_years(CAST(k.k - 1 AS INTEGER)) AS DATE) AS start_k,
         CAST(u.buy + to_years(CAST(k.k AS INTEGER)) AS DATE) AS end_k
  FROM usable u, range(1, 40) k(k)
),
exposed AS (
  SELECT policy_year, status, elapse_date, start_k, end_k FROM years
  WHERE start_k <= DATE '2025-06-30' AND NOT (status = 'lapsed' AND elapse_date < start_k)
)
SELECT CAST(policy_year AS INTEGER) AS policy_year, count(*) AS exposed,
       count(*) FILTER (WHERE status = 'lapsed' AND elapse_date >= start_k AND elapse_date < end_k) AS lapsed,
       (count(*) FILTER (WHERE status = 'lapsed' AND elapse_date >= start_k AND elapse_date < end_k)) / count(*) AS rate
FROM exposed GROUP BY policy_year
