valid AS (
  SELECT b.* FROM pricing_basis b
  WHERE b.t_age IS NOT NULL AND b.interest_rate IS NOT NULL AND b.sa IS NOT NULL
    AND b.mortratio_prem_0 IS NOT NULL AND b.disability_ratio IS NOT NULL
    AND b.nursing_ratio IS NOT NULL AND b.nursing_age IS NOT NULL
    AND b.interest_rate > -1 AND b.sa > 0
    AND EXISTS (SELECT 1 FROM mort_10_13 m WHERE m.age = b.t_age - 1)
),
cell_years AS (
  SELECT v.basis_id, v.t_age, v.mortratio_prem_0, a.age_buy, s.sex, t.ppp, y.t AS policy_year,
         a.age_buy + y.t - 1 AS age, CASE WHEN y.t <= v.t_age - a.age_buy THEN 1 ELSE 0 END AS bpp_
  FROM valid v, (VALUES ('M'), ('F')) s(sex), (VALUES (10), (15), (20), (30)) t(ppp),
       range(18, 71) a(age_buy), range(1, 200) y(t)
  WHERE a.age_buy <= 70 - t.ppp AND y.t <= v.t_age - a.age_buy
),
rated AS (
  SELECT y.*,
         CAST(CASE WHEN y.age > y.t_age - 1 THEN 0
                   ELSE (CASE WHEN y.sex = 'M' THEN m.cl1 ELSE m.cl2 END) * y.mortratio_prem_0 * y.bpp_ END
              AS DECIMAL(17,12)) AS qx,
         CAST(CASE WHEN y.age > y.t_age - 1 THEN 0
                   ELSE (CASE WHEN y.sex = 'M' THEN d.k_male ELSE d.k_female END) * y.bpp_ END
              AS DECIMAL(17,12)) AS kx,
         CAST((CASE WHEN y.sex = 'M' THEN d.male ELSE d.female END) * y.bpp_ AS DECIMAL(17,12)) AS qx_ci
  FROM cell_years y JOIN mort_10_13 m ON m.age = y.age JOIN dd_table d ON d.age = y.age
),
net AS (
  SELECT r.*,
         CAST(CASE WHEN r.age = r.t_age - 1 THEN r.qx - r.qx_ci ELSE r.qx * (1 - r.kx) END * r.bpp_
              AS DECIMAL(17,12)) AS qx_d
  FROM rated r
)
