-- Added tokens the store does not hold.
WITH l AS (SELECT DISTINCT publish_id, arch, kind, body FROM change_lists),
t AS (SELECT publish_id, arch, kind, unnest(regexp_extract_all(body, '[^ \t\r\n]+')) AS token,
             unnest(range(len(regexp_extract_all(body, '[^ \t\r\n]+')))) AS pos FROM l)
SELECT publish_id, arch, pos, token AS sha1 FROM t
WHERE kind = 'new' AND token NOT IN (SELECT sha1 FROM blob_store)
