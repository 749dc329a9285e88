std_claims AS (
  SELECT pol_no, user_id, insur_code,
         coalesce(try_strptime(trim(claim_date), '%Y-%m-%d'), try_strptime(trim(claim_date), '%Y/%m/%d'),
                  try_strptime(trim(claim_date), '%Y%m%d'))::DATE AS claim_date,
         CASE WHEN lower(trim(claim_item)) = '残疾' THEN 'disability'
              WHEN lower(trim(claim_item)) = '护理' THEN 'nursing'
              WHEN lower(trim(claim_item)) IN ('disability', 'nursing', 'old_age', 'death', 'waiver')
                THEN lower(trim(claim_item)) END AS claim_item,
         CAST(claim_mnt AS DECIMAL(35,6)) AS claim_mnt
  FROM claim_info
),
clean_claims AS (
  SELECT pol_no, min(user_id) AS user_id, min(insur_code) AS insur_code, claim_date, claim_item, claim_mnt
  FROM std_claims
  GROUP BY pol_no, claim_date, claim_item, claim_mnt
)
