-- Holding-period profile of surrendered policies by product and payment term.
WITH /*policies*/, /*surrenders*/
SELECT p.insur_code, p.ppp, count(*) AS surrenders, avg(s.days_held) AS avg_days,
       count(*) FILTER (WHERE s.days_held <= 365) AS within_year, max(s.days_held) AS max_days
FROM clean_surrenders s JOIN clean_policies p ON p.pol_no = s.pol_no
GROUP BY p.insur_code, p.ppp
