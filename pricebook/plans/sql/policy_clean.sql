-- One row per policy: parsed term and dates, trimmed product, status with lapse final.
WITH /*policies*/
SELECT pol_no, user_id, ppp, age_buy, buy_ts, insur_code, insur_name, status, elapse_date
FROM clean_policies
