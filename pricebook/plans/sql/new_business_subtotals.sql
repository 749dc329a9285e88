-- Policies and distinct customers at every level of province, product and sale year.
WITH /*policies*/, /*clients*/,
sold AS (
  SELECT p.user_id, c.province, p.insur_code, CAST(year(p.buy_ts) AS INTEGER) AS sale_year
  FROM clean_policies p LEFT JOIN clean_clients c ON c.user_id = p.user_id WHERE p.buy_ts IS NOT NULL
)
SELECT grouping(province) = 0 AS by_province, grouping(insur_code) = 0 AS by_product, grouping(sale_year) = 0 AS by_year,
       province, insur_code, sale_year, count(*) AS policies, count(DISTINCT user_id) AS customers
FROM sold GROUP BY CUBE (province, insur_code, sale_year)
