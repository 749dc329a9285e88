-- Expense loading of each policy year: r1 .. r5 in years 1-5, r6_ after, 0 once paid up.
WITH valid AS (
  SELECT b.* FROM pricing_basis b
  WHERE b.t_age IS NOT NULL AND b.interest_rate IS NOT NULL AND b.sa IS NOT NULL
    AND b.mortratio_prem_0 IS NOT NULL AND b.disability_ratio IS NOT NULL
    AND b.nursing_ratio IS NOT NULL AND b.nursing_age IS NOT NULL
    AND b.interest_rate > -1 AND b.sa > 0
    AND EXISTS (SELECT 1 FROM mort_10_13 m WHERE m.age = b.t_age - 1)
),
years AS (
  SELECT v.basis_id, a.age_buy, s.sex, t.ppp, y.t AS policy_year
  FROM valid v, (VALUES ('M'), ('F')) s(sex), (VALUES (10), (15), (20), (30)) t(ppp),
       range(18, 71) a(age_buy), range(1, 200) y(t)
  WHERE a.age_buy <= 70 - t.ppp AND y.t <= v.t_age - a.age_buy
)
SELECT y.basis_id, CAST(y.age_buy AS SMALLINT) AS age_buy, y.sex, CAST(y.ppp AS SMALLINT) AS ppp,
       CAST(y.policy_year AS SMALLINT) AS policy_year,
       CAST(CASE WHEN y.policy_year > y.ppp THEN 0
                 WHEN y.policy_year = 1 THEN r.r1 WHEN y.policy_year = 2 THEN r.r2
                 WHEN y.policy_year = 3 THEN r.r3 WHEN y.policy_year = 4 THEN r.r4
                 WHEN y.policy_year = 5 THEN r.r5 ELSE r.r6_ END AS DECIMAL(17,12)) AS expense
FROM years y JOIN pre_add_exp_ratio r ON r.ppp = y.ppp
