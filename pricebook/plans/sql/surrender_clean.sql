-- One row per surrendered policy with the holding period checked against its dates.
WITH std AS (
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
one AS (
  SELECT pol_no, min(buy_date) AS buy_date, min(elapse_date) AS elapse_date, min(keep_days) AS keep_days
  FROM std GROUP BY pol_no
)
SELECT pol_no, buy_date, elapse_date, CAST(keep_days AS SMALLINT) AS keep_days,
       CAST(date_diff('day', buy_date, elapse_date) AS INTEGER) AS days_held,
       CAST(keep_days AS INTEGER) = date_diff('day', buy_date, elapse_date) AS consistent
FROM one
