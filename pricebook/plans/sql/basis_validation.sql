-- Each assumption set with whether it can be priced and the first parameter that fails.
WITH ages AS (SELECT DISTINCT CAST(age AS INTEGER) AS age FROM mort_10_13),
checked AS (
  SELECT b.basis_id,
         CASE WHEN b.t_age IS NULL OR NOT EXISTS (SELECT 1 FROM ages a WHERE a.age = b.t_age - 1) THEN 't_age'
              WHEN b.interest_rate IS NULL OR b.interest_rate <= -1 THEN 'interest_rate'
              WHEN b.sa IS NULL OR b.sa <= 0 THEN 'sa'
              WHEN b.mortratio_prem_0 IS NULL THEN 'mortratio_prem_0'
              WHEN b.disability_ratio IS NULL THEN 'disability_ratio'
              WHEN b.nursing_ratio IS NULL THEN 'nursing_ratio'
              WHEN b.nursing_age IS NULL THEN 'nursing_age' END AS reason
  FROM pricing_basis b
)
SELECT basis_id, reason IS NULL AS valid, reason FROM checked
