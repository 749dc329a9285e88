std_policies AS (
  SELECT pol_no, user_id,
         CASE WHEN regexp_full_match(pt, '[0-9]+') THEN TRY_CAST(pt AS INTEGER) END AS ppp,
         CAST(age_buy AS BIGINT) AS age_buy,
         coalesce(try_strptime(trim(buy_datetime), '%Y-%m-%d %H:%M:%S'),
                  try_strptime(trim(buy_datetime), '%Y-%m-%dT%H:%M:%S'),
                  try_strptime(trim(buy_datetime), '%Y/%m/%d %H:%M:%S'),
                  try_strptime(trim(buy_datetime), '%Y-%m-%d'),
                  try_strptime(trim(buy_datetime), '%Y/%m/%d'),
                  try_strptime(trim(buy_datetime), '%Y%m%d')) AS buy_ts,
         trim(insur_code) AS insur_code, trim(insur_name) AS insur_name, pol_flag,
         CAST(coalesce(try_strptime(trim(elapse_date), '%Y-%m-%d'), try_strptime(trim(elapse_date), '%Y/%m/%d'),
                       try_strptime(trim(elapse_date), '%Y%m%d')) AS DATE) AS elapse_date
  FROM (SELECT *, trim(regexp_replace(translate(trim(ppp), '０１２３４５６７８９', '0123456789'), '年$', '')) AS pt
        FROM policy_benefit)
),
clean_policies AS (
  SELECT pol_no, min(user_id) AS user_id, min(ppp) AS ppp, min(age_buy) AS age_buy, min(buy_ts) AS buy_ts,
         min(insur_code) AS insur_code, min(insur_name) AS insur_name,
         CASE WHEN max(CASE WHEN pol_flag = 0 THEN 1 ELSE 0 END) = 1 THEN 'lapsed'
              WHEN max(CASE WHEN pol_flag = 1 THEN 1 ELSE 0 END) = 1 THEN 'in_force'
              ELSE 'unknown' END AS status,
         CASE WHEN max(CASE WHEN pol_flag = 0 THEN 1 ELSE 0 END) = 1
              THEN min(CASE WHEN pol_flag = 0 THEN elapse_date END) END AS elapse_date
  FROM std_policies GROUP BY pol_no
),
client_sex AS (
  SELECT user_id,
         min(CASE WHEN upper(trim(sex)) IN ('M', '男') THEN 'M' WHEN upper(trim(sex)) IN ('F', '女') THEN 'F' END) AS sex
  FROM policy_client WHERE user_id IS NOT NULL GROUP BY user_id
)
