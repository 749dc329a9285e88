std_clients AS (
  SELECT user_id,
         regexp_replace(trim(name), '\s+', ' ', 'g') AS name,
         upper(trim(id_card)) AS id_card,
         CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13
                   AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86')
              THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3, 11)
              WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) > 0
              THEN regexp_replace(phone, '[^0-9]', '', 'g') END AS phone,
         CASE WHEN upper(trim(sex)) IN ('M', '男') THEN 'M' WHEN upper(trim(sex)) IN ('F', '女') THEN 'F' END AS sex,
         CAST(coalesce(try_strptime(trim(birthday), '%Y-%m-%d'), try_strptime(trim(birthday), '%Y/%m/%d'),
                       try_strptime(trim(birthday), '%Y%m%d')) AS DATE) AS birthday_raw,
         trim(regexp_replace(trim(province), '省$', '')) AS province,
         trim(city) AS city, trim(direction) AS direction, income
  FROM policy_client WHERE user_id IS NOT NULL
),
clean_clients AS (
  SELECT user_id, min(name) AS name, min(id_card) AS id_card, min(phone) AS phone, min(sex) AS sex,
         min(CASE WHEN birthday_raw <> DATE '1900-01-01' THEN birthday_raw END) AS birthday,
         min(province) AS province, min(city) AS city, min(direction) AS direction, min(income) AS income
  FROM std_clients GROUP BY user_id
)
