-- Rows whose policy or customer reference points nowhere, per check and issue (zeros included).
WITH users AS (SELECT DISTINCT user_id FROM policy_client WHERE user_id IS NOT NULL),
pols AS (SELECT DISTINCT pol_no FROM policy_benefit),
owners AS (SELECT DISTINCT pol_no, user_id FROM policy_benefit WHERE user_id IS NOT NULL),
lapsed AS (SELECT DISTINCT pol_no FROM policy_benefit WHERE pol_flag = 0),
numbered_claims AS (SELECT pol_no, user_id, row_number() OVER () AS rn FROM claim_info),
claim_owner AS (
  SELECT c.rn, c.pol_no, c.user_id, max(CASE WHEN o.user_id = c.user_id THEN 1 WHEN o.user_id IS NOT NULL THEN 0 END) AS same
  FROM numbered_claims c LEFT JOIN owners o ON o.pol_no = c.pol_no
  GROUP BY c.rn, c.pol_no, c.user_id
)
SELECT 'policy_user_exists' AS check_name, 'orphan' AS issue,
       count(*) FILTER (WHERE b.user_id IS NOT NULL AND b.user_id NOT IN (SELECT user_id FROM users)) AS rows
FROM policy_benefit b
UNION ALL
SELECT 'policy_user_exists', 'null_ref', count(*) FILTER (WHERE user_id IS NULL) FROM policy_benefit
UNION ALL
SELECT 'claim_policy_exists', 'orphan',
       count(*) FILTER (WHERE pol_no IS NOT NULL AND pol_no NOT IN (SELECT pol_no FROM pols WHERE pol_no IS NOT NULL))
FROM claim_info
UNION ALL
SELECT 'claim_policy_exists', 'null_ref', count(*) FILTER (WHERE pol_no IS NULL) FROM claim_info
UNION ALL
SELECT 'surrender_policy_exists', 'orphan',
       count(*) FILTER (WHERE pol_no IS NOT NULL AND pol_no NOT IN (SELECT pol_no FROM pols WHERE pol_no IS NOT NULL))
FROM policy_surrender
UNION ALL
SELECT 'surrender_policy_exists', 'null_ref', count(*) FILTER (WHERE pol_no IS NULL) FROM policy_surrender
UNION ALL
SELECT 'claim_user_matches_policy', 'mismatch', count(*) FILTER (WHERE user_id IS NOT NULL AND same = 0) FROM claim_owner
UNION ALL
SELECT 'claim_user_matches_policy', 'null_ref', count(*) FILTER (WHERE user_id IS NULL) FROM claim_owner
UNION ALL
SELECT 'surrender_of_lapsed_policy', 'not_lapsed',
       count(*) FILTER (WHERE s.pol_no IN (SELECT pol_no FROM pols WHERE pol_no IS NOT NULL)
                          AND s.pol_no NOT IN (SELECT pol_no FROM lapsed WHERE pol_no IS NOT NULL))
FROM policy_surrender s
UNION ALL
SELECT 'surrender_of_lapsed_policy', 'null_ref', count(*) FILTER (WHERE pol_no IS NULL) FROM policy_surrender
