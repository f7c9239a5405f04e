-- Live rows removed by admitted publishes; the last requester is reported.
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
d AS (SELECT a.publish_id, a.requested_at, a.tree, a.repo, t.arch, a.channel, a.use_debug, t.token
      FROM t JOIN a ON a.publish_id = t.publish_id WHERE t.kind = 'old'),
c AS (SELECT DISTINCT tree, repo, is_debug, arch, channel, fullname, sha1 FROM repo_catalog)
SELECT arg_max(d.publish_id, (d.requested_at, d.publish_id)) AS publish_id,
       c.tree, c.repo, c.is_debug, c.arch, c.channel, c.fullname, c.sha1
FROM c JOIN d ON d.tree = c.tree AND d.repo = c.repo AND d.arch = c.arch AND d.channel = c.channel
             AND d.token = c.fullname AND (NOT c.is_debug OR d.use_debug)
GROUP BY ALL
