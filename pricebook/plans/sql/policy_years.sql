-- Each priced cell expanded to policy years 1 .. bpp with attained age and period flags.
WITH valid AS (
  SELECT b.* FROM pricing_basis b
  WHERE b.t_age IS NOT NULL AND b.interest_rate IS NOT NULL AND b.sa IS NOT NULL
    AND b.mortratio_prem_0 IS NOT NULL AND b.disability_ratio IS NOT NULL
    AND b.nursing_ratio IS NOT NULL AND b.nursing_age IS NOT NULL
    AND b.interest_rate > -1 AND b.sa > 0
    AND EXISTS (SELECT 1 FROM mort_10_13 m WHERE m.age = b.t_age - 1)
),
cells AS (
  SELECT v.basis_id, a.age_buy, s.sex, t.ppp, v.t_age - a.age_buy AS bpp
  FROM valid v, (VALUES ('M'), ('F')) s(sex), (VALUES (10), (15), (20), (30)) t(ppp), range(18, 71) a(age_buy)
  WHERE a.age_buy <= 70 - t.ppp
)
SELECT c.basis_id, CAST(c.age_buy AS SMALLINT) AS age_buy, c.sex, CAST(c.ppp AS SMALLINT) AS ppp,
       CAST(c.bpp AS SMALLINT) AS bpp, CAST(y.t AS SMALLINT) AS policy_year,
       CAST(c.age_buy + y.t - 1 AS SMALLINT) AS age,
       CAST(CASE WHEN y.t <= c.ppp THEN 1 ELSE 0 END AS SMALLINT) AS ppp_,
       CAST(CASE WHEN y.t <= c.bpp THEN 1 ELSE 0 END AS SMALLINT) AS bpp_
FROM cells c, range(1, 200) y(t)
WHERE y.t <= c.bpp
