-- Death rate net of critical-illness deaths per cell-year, negatives flagged.
WITH /*cell_years*/
SELECT basis_id, CAST(age_buy AS SMALLINT) AS age_buy, sex, CAST(ppp AS SMALLINT) AS ppp,
       CAST(policy_year AS SMALLINT) AS policy_year, CAST(age AS SMALLINT) AS age,
       qx_d, qx_d < 0 AS flag_negative
FROM net
