std_surrenders AS (
  SELECT pol_no,
         CAST(coalesce(try_strptime(trim(buy_datetime), '%Y-%m-%d %H:%M:%S'),
                       try_strptime(trim(buy_datetime), '%Y-%m-%dT%H:%M:%S'),
                       try_strptime(trim(buy_datetime), '%Y/%m/%d %H:%M:%S'),
                       try_strptime(trim(buy_datetime), '%Y-%m-%d'),
                       try_strptime(trim(buy_datetime), '%Y/%m/%d'),
                       try_strptime(trim(buy_datetime), '%Y%m%d')) AS DATE) AS buy_date,
         CAST(coalesce(try_strptime(trim(elapse_date), '%Y-%m-%d'), try_strptime(trim(elapse_date), '%Y/%m/%d'),
                       try_strptime(trim(elapse_date), '%Y%m%d')) AS DATE) AS elapse_date,
         keep_days
  FROM policy_surrender
),
clean_surrenders AS (
  SELECT pol_no, min(buy_date) AS buy_date, min(elapse_date) AS elapse_date, min(keep_days) AS keep_days,
         CAST(date_diff('day', min(buy_date), min(elapse_date)) AS INTEGER) AS days_held
  FROM std_surrenders GROUP BY pol_no
)
