-- Every positive claim with its customer's last purchase, cover in force that day and recent claims.
WITH /*policies*/, /*claims*/,
covers AS (SELECT pol_no, min(sa) AS sa FROM policy_cover GROUP BY pol_no),
positive AS (
  SELECT c.pol_no, c.claim_date, c.claim_item, c.claim_mnt, p.user_id, row_number() OVER () AS claim_no
  FROM clean_claims c LEFT JOIN clean_policies p ON p.pol_no = c.pol_no WHERE c.claim_mnt > 0
),
known AS (SELECT * FROM positive WHERE user_id IS NOT NULL AND claim_date IS NOT NULL),
purchases AS (
  SELECT k.claim_no, p.pol_no, date_diff('day', CAST(p.buy_ts AS DATE), k.claim_date) AS days,
         row_number() OVER (PARTITION BY k.claim_no ORDER BY p.buy_ts DESC, p.pol_no) AS place
  FROM known k JOIN clean_policies p ON p.user_id = k.user_id AND CAST(p.buy_ts AS DATE) <= k.claim_date
),
cover AS (
  SELECT k.claim_no, count(*) AS in_force, sum(coalesce(v.sa, 0)) AS sum_assured
  FROM known k
  JOIN clean_policies p ON p.user_id = k.user_id AND CAST(p.buy_ts AS DATE) <= k.claim_date
   AND (p.status = 'in_force' OR (p.status = 'lapsed' AND p.elapse_date > k.claim_date))
  LEFT JOIN covers v ON v.pol_no = p.pol_no
  GROUP BY k.claim_no
),
recent AS (
  SELECT k.claim_no, count(*) - 1 AS claims, sum(o.claim_mnt) - any_value(k.claim_mnt) AS amount
  FROM known k JOIN known o ON o.user_id = k.user_id AND o.claim_date BETWEEN k.claim_date - 90 AND k.claim_date
  GROUP BY k.claim_no
)
SELECT c.pol_no, c.claim_date, c.claim_item, c.claim_mnt, l.pol_no AS last_policy,
       CAST(l.days AS INTEGER) AS days_since_purchase,
       CASE WHEN r.claim_no IS NOT NULL THEN coalesce(i.in_force, 0) END AS in_force,
       CASE WHEN r.claim_no IS NOT NULL THEN coalesce(i.sum_assured, 0) END AS sum_assured,
       r.claims AS recent_claims, r.amount AS recent_amount
FROM positive c
LEFT JOIN (SELECT * FROM purchases WHERE place = 1) l ON l.claim_no = c.claim_no
LEFT JOIN cover i ON i.claim_no = c.claim_no
LEFT JOIN recent r ON r.claim_no = c.claim_no
