-- Endpoints of admitted container publishes, with debug twins.
WITH l AS (SELECT DISTINCT publish_id, arch, kind, body FROM change_lists),
t AS (SELECT publish_id, arch, kind, unnest(regexp_extract_all(body, '[^ \t\r\n]+')) AS token,
             unnest(range(len(regexp_extract_all(body, '[^ \t\r\n]+')))) AS pos FROM l),
m AS (SELECT publish_id, count(*) AS n FROM t
      WHERE kind = 'new' AND token NOT IN (SELECT sha1 FROM blob_store) GROUP BY publish_id),
a AS (SELECT r.publish_id, r.save_to_platform AS tree, r.repository_name AS repo, r.requested_at,
             CASE WHEN r.testing IS NOT DISTINCT FROM 'true' THEN 'testing'
                  WHEN r.released IS NOT DISTINCT FROM 'true' THEN 'updates' ELSE 'release' END AS channel,
             r.build_for_platform IS NOT DISTINCT FROM 'orbit-server7'
               AND r.testing IS DISTINCT FROM 'true' AS use_debug,
             r.is_container IS NOT DISTINCT FROM 'true' AS is_container,
             r.regenerate_metadata IS NOT DISTINCT FROM 'true' AS regenerate,
             r.save_to_platform, r.repository_name
      FROM publish_requests r LEFT JOIN m ON m.publish_id = r.publish_id
      WHERE NOT r.mirror_locked AND m.n IS NULL),
lists AS (SELECT DISTINCT publish_id, arch FROM t),
v AS (SELECT a.*, l.arch FROM a JOIN lists l ON l.publish_id = a.publish_id WHERE a.is_container)
SELECT publish_id, arch, false AS is_debug,
       'container-' || publish_id || '-' || arch AS name,
       'http://mirror.example.test/' || save_to_platform || '/container/' || publish_id || '/' || arch
         || '/' || repository_name || '/' || channel AS url
FROM v
UNION ALL
SELECT publish_id, arch, true, 'container-' || publish_id || '-' || arch || '-debug',
       'http://mirror.example.test/' || save_to_platform || '/container/' || publish_id || '/' || arch
         || '/debug_' || repository_name || '/' || channel
FROM v WHERE use_debug
