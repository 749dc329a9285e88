-- Per-year benefit amounts per unit sum assured.
WITH valid AS (
  SELECT b.* FROM pricing_basis b
  WHERE b.t_age IS NOT NULL AND b.interest_rate IS NOT NULL AND b.sa IS NOT NULL
    AND b.mortratio_prem_0 IS NOT NULL AND b.disability_ratio IS NOT NULL
    AND b.nursing_ratio IS NOT NULL AND b.nursing_age IS NOT NULL
    AND b.interest_rate > -1 AND b.sa > 0
    AND EXISTS (SELECT 1 FROM mort_10_13 m WHERE m.age = b.t_age - 1)
),
years AS (
  SELECT v.basis_id, v.t_age, v.disability_ratio, v.nursing_ratio, v.nursing_age,
         a.age_buy, s.sex, t.ppp, y.t AS policy_year, a.age_buy + y.t - 1 AS age
  FROM valid v, (VALUES ('M'), ('F')) s(sex), (VALUES (10), (15), (20), (30)) t(ppp),
       range(18, 71) a(age_buy), range(1, 200) y(t)
  WHERE a.age_buy <= 70 - t.ppp AND y.t <= v.t_age - a.age_buy
)
SELECT basis_id, CAST(age_buy AS SMALLINT) AS age_buy, sex, CAST(ppp AS SMALLINT) AS ppp,
       CAST(policy_year AS SMALLINT) AS policy_year,
       CAST(disability_ratio AS DECIMAL(17,12)) AS db1,
       CAST(CASE WHEN age < nursing_age THEN nursing_ratio ELSE 0 END AS DECIMAL(17,12)) AS db2_factor,
       CAST(CASE WHEN age >= nursing_age THEN nursing_ratio ELSE 0 END AS DECIMAL(17,12)) AS db3,
       CAST(least(ppp, policy_year) AS DECIMAL(5,2)) AS db4
FROM years
