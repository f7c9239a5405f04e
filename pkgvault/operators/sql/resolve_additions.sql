-- Named rows added by admitted publishes; the later position wins per name.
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
x AS (SELECT a.publish_id, a.tree, a.repo, t.arch, a.channel, a.use_debug, b.fullname, b.name, b.sha1, t.pos
      FROM t JOIN a ON a.publish_id = t.publish_id JOIN blob_store b ON b.sha1 = t.token
      WHERE t.kind = 'new' AND (NOT a.use_debug OR ends_with(b.fullname, '.rpm')))
SELECT publish_id, tree, repo, use_debug AND contains(arg_max(name, pos), 'debuginfo') AS is_debug,
       arch, channel, fullname, arg_max(sha1, pos) AS sha1, arg_max(name, pos) AS name
FROM x GROUP BY publish_id, tree, repo, arch, channel, use_debug, fullname
