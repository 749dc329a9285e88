-- One row per area id: names trimmed, city and direction title-cased, trailing 省 removed.
WITH std AS (
  SELECT CAST(id AS SMALLINT) AS id,
         trim(regexp_replace(trim(province), '省$', '')) AS province,
         array_to_string(list_transform(string_split(lower(trim(city)), ' '),
                                        lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS city,
         array_to_string(list_transform(string_split(lower(trim(direction)), ' '),
                                        lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS direction
  FROM area
)
SELECT id, min(province) AS province, min(city) AS city, min(direction) AS direction
FROM std GROUP BY id
