-- Policies in force on 31 December of each year 2012-2024 by product, zero counts included.
WITH /*policies*/,
years AS (SELECT range AS year_end FROM range(2012, 2025)),
codes AS (SELECT DISTINCT insur_code FROM clean_policies)
SELECT CAST(y.year_end AS INTEGER) AS year_end, c.insur_code,
       (SELECT count(*) FROM clean_policies p
        WHERE p.insur_code IS NOT DISTINCT FROM c.insur_code AND p.buy_ts IS NOT NULL
          AND CAST(p.buy_ts AS DATE) <= make_date(CAST(y.year_end AS INTEGER), 12, 31)
          AND (p.status = 'in_force'
               OR (p.status = 'lapsed' AND p.elapse_date > make_date(CAST(y.year_end AS INTEGER), 12, 31)))
       ) AS in_force
FROM codes c, years y
