-- Policies whose declared issue age differs from completed years between birthday and sale date.
WITH /*policies*/, /*clients*/,
aged AS (
  SELECT p.pol_no, p.user_id, p.age_buy, c.birthday, CAST(p.buy_ts AS DATE) AS sold
  FROM clean_policies p LEFT JOIN clean_clients c ON c.user_id = p.user_id
),
computed AS (
  SELECT pol_no, user_id, age_buy,
         CAST(year(sold) - year(birthday)
              - CASE WHEN month(sold) < month(birthday)
                          OR (month(sold) = month(birthday) AND day(sold) < day(birthday)) THEN 1 ELSE 0 END
              AS INTEGER) AS computed_age
  FROM aged
)
SELECT pol_no, user_id, age_buy, computed_age FROM computed
WHERE age_buy IS NOT NULL AND computed_age IS NOT NULL AND age_buy <> computed_age
