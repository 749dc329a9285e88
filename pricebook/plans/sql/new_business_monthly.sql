-- Monthly sales count by product and payment term, one row per policy.
WITH std AS (
  SELECT pol_no,
         coalesce(try_strptime(trim(buy_datetime), '%Y-%m-%d %H:%M:%S'),
                  try_strptime(trim(buy_datetime), '%Y-%m-%dT%H:%M:%S'),
                  try_strptime(trim(buy_datetime), '%Y/%m/%d %H:%M:%S'),
                  try_strptime(trim(buy_datetime), '%Y-%m-%d'),
                  try_strptime(trim(buy_datetime), '%Y/%m/%d'),
                  try_strptime(trim(buy_datetime), '%Y%m%d')) AS buy_ts,
         trim(insur_code) AS insur_code,
         trim(regexp_replace(translate(trim(ppp), '０１２３４５６７８９', '0123456789'), '年$', '')) AS ppp_text
  FROM policy_benefit
),
one AS (
  SELECT pol_no, min(buy_ts) AS buy_ts, min(insur_code) AS insur_code,
         min(CASE WHEN regexp_full_match(ppp_text, '[0-9]+') THEN TRY_CAST(ppp_text AS INTEGER) END) AS ppp
  FROM std GROUP BY pol_no
)
SELECT CAST(date_trunc('month', buy_ts) AS DATE) AS month, insur_code, ppp, count(*) AS policies
FROM one WHERE buy_ts IS NOT NULL
GROUP BY 1, 2, 3
