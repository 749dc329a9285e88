-- Identity-card numbers held by two or more user ids, with the sorted ids.
WITH pairs AS (
  SELECT DISTINCT upper(trim(id_card)) AS id_card, user_id FROM policy_client
  WHERE id_card IS NOT NULL AND user_id IS NOT NULL
)
SELECT id_card, list_sort(list(user_id)) AS users, CAST(count(*) AS BIGINT) AS n_users
FROM pairs GROUP BY id_card HAVING count(*) >= 2
