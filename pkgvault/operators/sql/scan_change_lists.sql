-- One row per list token with its validity.
WITH l AS (SELECT DISTINCT publish_id, arch, kind, body FROM change_lists),
t AS (SELECT publish_id, arch, kind, unnest(regexp_extract_all(body, '[^ \t\r\n]+')) AS token,
             unnest(range(len(regexp_extract_all(body, '[^ \t\r\n]+')))) AS pos FROM l)
SELECT publish_id, arch, CASE kind WHEN 'new' THEN 'add' ELSE 'remove' END AS op, pos, token,
       kind = 'old' OR regexp_full_match(token, '[0-9a-f]{40}') AS valid
FROM t WHERE kind IN ('new', 'old')
