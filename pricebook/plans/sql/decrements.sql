-- Healthy lives and their exits by death and by critical illness per cell-year.
WITH RECURSIVE /*cell_years*/, /*cohort_walk*/
SELECT basis_id, CAST(age_buy AS SMALLINT) AS age_buy, sex, CAST(ppp AS SMALLINT) AS ppp,
       CAST(policy_year AS SMALLINT) AS policy_year, lx_d, dx_d, dx_ci
FROM walk
