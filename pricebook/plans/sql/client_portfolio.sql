-- One summary row per customer: policies, in force, lapsed, claims, net claims, surrenders.
WITH /*policies*/, /*claims*/, /*surrenders*/,
users AS (SELECT DISTINCT user_id FROM policy_client WHERE user_id IS NOT NULL),
held AS (
  SELECT user_id, count(*) AS policies, count(*) FILTER (WHERE status = 'in_force') AS in_force,
         count(*) FILTER (WHERE status = 'lapsed') AS lapsed
  FROM clean_policies GROUP BY user_id
),
claimed AS (
  SELECT p.user_id, count(*) AS claims, sum(c.claim_mnt) AS net_claims
  FROM clean_claims c JOIN clean_policies p ON p.pol_no = c.pol_no GROUP BY p.user_id
),
surrendered AS (
  SELECT p.user_id, count(*) AS surrenders
  FROM clean_surrenders s JOIN clean_policies p ON p.pol_no = s.pol_no GROUP BY p.user_id
)
SELECT u.user_id, coalesce(h.policies, 0) AS policies, coalesce(h.in_force, 0) AS in_force,
       coalesce(h.lapsed, 0) AS lapsed, coalesce(c.claims, 0) AS claims,
       CAST(coalesce(c.net_claims, 0) AS DECIMAL(38,6)) AS net_claims, coalesce(s.surrenders, 0) AS surrenders
FROM users u LEFT JOIN held h ON h.user_id = u.user_id LEFT JOIN claimed c ON c.user_id = u.user_id
LEFT JOIN surrendered s ON s.user_id = u.user_id
