-- Latest store state per hash with lookup counts.
WITH s AS (
  SELECT sha1, fetched_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                   AND json_type(body, '$[0]') = 'OBJECT'
                   AND json_type(body, '$[0].file_name') = 'VARCHAR' THEN 'found'
              WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                   AND json_array_length(body) = 0 THEN 'missing'
              ELSE 'invalid' END AS state,
         body
  FROM store_responses),
n AS (SELECT *, CASE WHEN state = 'found' THEN json_extract_string(body, '$[0].file_name') END AS fullname FROM s),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY sha1
    ORDER BY (state = 'invalid'), fetched_at DESC, (state = 'found') DESC, fullname ASC NULLS LAST) AS rk
  FROM n)
SELECT sha1, count(*) AS n_lookups, count(*) FILTER (WHERE state = 'invalid') AS n_invalid,
       max(state) FILTER (WHERE rk = 1) AS last_state,
       max(fullname) FILTER (WHERE rk = 1) AS last_fullname
FROM ranked GROUP BY sha1
