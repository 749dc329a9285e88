-- Policies outside every pricing cell, with the first failing reason among term, sex and age.
WITH /*policies*/,
joined AS (
  SELECT p.pol_no, p.ppp, p.age_buy, c.sex FROM clean_policies p LEFT JOIN client_sex c ON c.user_id = p.user_id
),
reasons AS (
  SELECT pol_no,
         CASE WHEN ppp IS NULL OR ppp NOT IN (10, 15, 20, 30) THEN 'term'
              WHEN sex IS NULL OR sex NOT IN ('M', 'F') THEN 'sex'
              WHEN age_buy IS NULL OR age_buy < 18 OR age_buy > 70 - ppp THEN 'age' END AS reason
  FROM joined
)
SELECT pol_no, reason FROM reasons WHERE reason IS NOT NULL
