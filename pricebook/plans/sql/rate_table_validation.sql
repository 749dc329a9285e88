-- Problems in the rate tables: missing or repeated keys, NULL or out-of-range used rates,
-- and a terminal death rate below the illness rate.
WITH need_age AS (SELECT range AS key FROM range(18, 106)),
need_ppp AS (SELECT * FROM (VALUES (10), (15), (20), (30)) t(key)),
m AS (SELECT CAST(age AS INTEGER) AS key, cl1, cl2 FROM mort_10_13),
d AS (SELECT CAST(age AS INTEGER) AS key, male, female, k_male, k_female FROM dd_table),
e AS (SELECT CAST(ppp AS INTEGER) AS key, r1, r2, r3, r4, r5, r6_ FROM pre_add_exp_ratio),
counts AS (
  SELECT 'mort_10_13' AS t, 'age' AS c, n.key, (SELECT count(*) FROM m WHERE m.key = n.key) AS n FROM need_age n
  UNION ALL SELECT 'dd_table', 'age', n.key, (SELECT count(*) FROM d WHERE d.key = n.key) FROM need_age n
  UNION ALL SELECT 'pre_add_exp_ratio', 'ppp', n.key, (SELECT count(*) FROM e WHERE e.key = n.key) FROM need_ppp n
),
vals AS (
  SELECT 'mort_10_13' AS t, u.c, m.key, u.v FROM m, LATERAL (VALUES ('cl1', m.cl1), ('cl2', m.cl2)) u(c, v)
  WHERE m.key BETWEEN 18 AND 105
  UNION ALL
  SELECT 'dd_table', u.c, d.key, u.v FROM d,
    LATERAL (VALUES ('male', d.male), ('female', d.female), ('k_male', d.k_male), ('k_female', d.k_female)) u(c, v)
  WHERE d.key BETWEEN 18 AND 105
  UNION ALL
  SELECT 'pre_add_exp_ratio', u.c, e.key, u.v FROM e,
    LATERAL (VALUES ('r1', e.r1), ('r2', e.r2), ('r3', e.r3), ('r4', e.r4), ('r5', e.r5), ('r6_', e.r6_)) u(c, v)
  WHERE e.key IN (10, 15, 20, 30)
),
problems AS (
  SELECT t, c, key, 'missing' AS issue FROM counts WHERE n = 0
  UNION ALL SELECT t, c, key, 'repeated' FROM counts WHERE n >= 2
  UNION ALL SELECT t, c, key, 'null' FROM vals WHERE v IS NULL
  UNION ALL SELECT t, c, key, 'out_of_range' FROM vals WHERE v < 0 OR v > 1
  UNION ALL SELECT 'mort_10_13', 'cl1', 105, 'negative_net' FROM m JOIN d ON m.key = d.key
    WHERE m.key = 105 AND m.cl1 < d.male
  UNION ALL SELECT 'mort_10_13', 'cl2', 105, 'negative_net' FROM m JOIN d ON m.key = d.key
    WHERE m.key = 105 AND m.cl2 < d.female
)
SELECT DISTINCT t AS table_name, c AS column_name, CAST(key AS INTEGER) AS key_value, issue FROM problems
