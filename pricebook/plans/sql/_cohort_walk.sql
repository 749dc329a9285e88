walk AS (
  SELECT basis_id, age_buy, sex, ppp, policy_year, qx, qx_d, qx_ci,
         CAST(1 AS DECIMAL(17,12)) AS lx, CAST(1 AS DECIMAL(17,12)) AS lx_d,
         CAST(round_even(qx_d, 12) AS DECIMAL(17,12)) AS dx_d,
         CAST(round_even(qx_ci, 12) AS DECIMAL(17,12)) AS dx_ci
  FROM net WHERE policy_year = 1
  UNION ALL
  SELECT n.basis_id, n.age_buy, n.sex, n.ppp, n.policy_year, n.qx, n.qx_d, n.qx_ci,
         CAST(round_even(w.lx * (1 - w.qx), 12) AS DECIMAL(17,12)),
         CAST(w.lx_d - w.dx_d - w.dx_ci AS DECIMAL(17,12)),
         CAST(round_even(CAST(w.lx_d - w.dx_d - w.dx_ci AS DECIMAL(17,12)) * n.qx_d, 12) AS DECIMAL(17,12)),
         CAST(round_even(CAST(w.lx_d - w.dx_d - w.dx_ci AS DECIMAL(17,12)) * n.qx_ci, 12) AS DECIMAL(17,12))
  FROM walk w JOIN net n
    ON n.basis_id = w.basis_id AND n.age_buy = w.age_buy AND n.sex = w.sex AND n.ppp = w.ppp
   AND n.policy_year = w.policy_year + 1
)
