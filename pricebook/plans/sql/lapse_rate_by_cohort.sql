-- Share of each sale year's policies lapsing within 730 days of sale, by payment term.
WITH /*policies*/
SELECT CAST(year(buy_ts) AS INTEGER) AS sale_year, ppp, count(*) AS policies,
       count(*) FILTER (WHERE status = 'lapsed'
                        AND date_diff('day', CAST(buy_ts AS DATE), elapse_date) BETWEEN 0 AND 730) AS early_lapses,
       (count(*) FILTER (WHERE status = 'lapsed'
                         AND date_diff('day', CAST(buy_ts AS DATE), elapse_date) BETWEEN 0 AND 730)) / count(*) AS rate
FROM clean_policies
WHERE status <> 'unknown' AND buy_ts IS NOT NULL AND year(buy_ts) <= 2022
GROUP BY 1, 2
