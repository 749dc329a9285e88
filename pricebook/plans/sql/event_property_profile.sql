-- Properties per event type and type of value, with rows that have none.
WITH tagged AS (
  SELECT event_type, props,
         CASE WHEN props IS NULL THEN 'missing' WHEN NOT json_valid(props) THEN 'invalid'
              WHEN json_type(props) <> 'OBJECT' THEN 'invalid' WHEN len(json_keys(props)) = 0 THEN 'empty' END AS without
  FROM events
),
fields AS (
  SELECT event_type, key AS property, type, value
  FROM (SELECT event_type, props FROM tagged WHERE without IS NULL) AS t, json_each(t.props)
)
SELECT event_type, CAST(NULL AS VARCHAR) AS property, without AS value_type, count(*) AS events, CAST(NULL AS DOUBLE) AS total
FROM tagged WHERE without IS NOT NULL GROUP BY event_type, without
UNION ALL
SELECT event_type, property, value_type, count(*), sum(CASE WHEN value_type = 'number' THEN CAST(value AS DOUBLE) END)
FROM (SELECT *, CASE type WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                          WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS value_type FROM fields)
GROUP BY event_type, property, value_type
