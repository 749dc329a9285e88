-- The 100 customers with the largest net claim amounts, ties by user id.
WITH /*policies*/, /*claims*/,
users AS (SELECT DISTINCT user_id FROM policy_client WHERE user_id IS NOT NULL),
claimed AS (
  SELECT p.user_id, count(*) AS claims, sum(c.claim_mnt) AS net_claims
  FROM clean_claims c JOIN clean_policies p ON p.pol_no = c.pol_no GROUP BY p.user_id
),
ranked AS (
  SELECT u.user_id, CAST(coalesce(c.net_claims, 0) AS DECIMAL(38,6)) AS net_claims, coalesce(c.claims, 0) AS claims
  FROM users u LEFT JOIN claimed c ON c.user_id = u.user_id
)
SELECT CAST(row_number() OVER (ORDER BY net_claims DESC, user_id ASC) AS INTEGER) AS rank, user_id, net_claims, claims
FROM ranked
ORDER BY net_claims DESC, user_id ASC
LIMIT 100
