-- Every priced cell of every valid assumption set: sex x payment term x issue age 18 .. 70 - ppp.
WITH valid AS (
  SELECT b.* FROM pricing_basis b
  WHERE b.t_age IS NOT NULL AND b.interest_rate IS NOT NULL AND b.sa IS NOT NULL
    AND b.mortratio_prem_0 IS NOT NULL AND b.disability_ratio IS NOT NULL
    AND b.nursing_ratio IS NOT NULL AND b.nursing_age IS NOT NULL
    AND b.interest_rate > -1 AND b.sa > 0
    AND EXISTS (SELECT 1 FROM mort_10_13 m WHERE m.age = b.t_age - 1)
),
sexes AS (SELECT * FROM (VALUES ('M'), ('F')) s(sex)),
terms AS (SELECT * FROM (VALUES (10), (15), (20), (30)) t(ppp))
SELECT v.basis_id, CAST(a.age_buy AS SMALLINT) AS age_buy, s.sex, CAST(t.ppp AS SMALLINT) AS ppp,
       CAST(v.t_age - a.age_buy AS SMALLINT) AS bpp
FROM valid v, sexes s, terms t, range(18, 71) a(age_buy)
WHERE a.age_buy <= 70 - t.ppp
