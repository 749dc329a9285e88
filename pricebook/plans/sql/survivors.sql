-- In-force fraction per cell-year: lx[1] = 1, lx[t] = round_half_even(lx[t-1] * (1 - qx[t-1]), 12).
WITH RECURSIVE /*cell_years*/, /*cohort_walk*/
SELECT basis_id, CAST(age_buy AS SMALLINT) AS age_buy, sex, CAST(ppp AS SMALLINT) AS ppp,
       CAST(policy_year AS SMALLINT) AS policy_year, lx
FROM walk
