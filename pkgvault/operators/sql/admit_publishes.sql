-- The publish gate.
WITH l AS (SELECT DISTINCT publish_id, arch, kind, body FROM change_lists),
t AS (SELECT publish_id, arch, kind, unnest(regexp_extract_all(body, '[^ \t\r\n]+')) AS token,
             unnest(range(len(regexp_extract_all(body, '[^ \t\r\n]+')))) AS pos FROM l),
m AS (SELECT publish_id, count(DISTINCT (arch, pos)) AS n FROM t
      WHERE kind = 'new' AND token NOT IN (SELECT sha1 FROM blob_store) GROUP BY publish_id)
SELECT r.publish_id, coalesce(m.n, 0) AS n_missing,
       CASE WHEN r.mirror_locked THEN 'mirror_busy' WHEN coalesce(m.n, 0) > 0 THEN 'missing_artifacts'
            ELSE 'admitted' END AS verdict
FROM publish_requests r LEFT JOIN m ON m.publish_id = r.publish_id
