-- Cells priced but not quoted, quotes with no cell, keys quoted twice and bad quotes.
WITH /*cell_years*/,
cells AS (SELECT DISTINCT basis_id, CAST(age_buy AS SMALLINT) AS age_buy, sex, CAST(ppp AS SMALLINT) AS ppp FROM cell_years),
quoted AS (
  SELECT basis_id, age_buy, sex, ppp, count(*) AS quotes,
         max(CASE WHEN prem IS NULL OR prem <= 0 THEN 1 ELSE 0 END) AS bad
  FROM prem_std_real GROUP BY basis_id, age_buy, sex, ppp
),
keyed AS (
  SELECT coalesce(c.basis_id, q.basis_id) AS basis_id, coalesce(c.age_buy, q.age_buy) AS age_buy,
         coalesce(c.sex, q.sex) AS sex, coalesce(c.ppp, q.ppp) AS ppp,
         c.basis_id IS NOT NULL AS is_cell, coalesce(q.quotes, 0) AS quotes, coalesce(q.bad, 0) AS bad
  FROM cells c FULL OUTER JOIN quoted q
    ON c.basis_id = q.basis_id AND c.age_buy = q.age_buy AND c.sex = q.sex AND c.ppp = q.ppp
)
SELECT basis_id, age_buy, sex, ppp, 'unquoted' AS issue, CAST(quotes AS BIGINT) AS quotes FROM keyed WHERE is_cell AND quotes = 0
UNION ALL
SELECT basis_id, age_buy, sex, ppp, 'unpriced', CAST(quotes AS BIGINT) FROM keyed WHERE NOT is_cell
UNION ALL
SELECT basis_id, age_buy, sex, ppp, 'repeated', CAST(quotes AS BIGINT) FROM keyed WHERE quotes >= 2
UNION ALL
SELECT basis_id, age_buy, sex, ppp, 'bad_quote', CAST(quotes AS BIGINT) FROM keyed WHERE bad = 1
