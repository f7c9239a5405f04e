-- The catalog after every admitted publish applies in request order: removals, then overwriting additions.
WITH l AS (SELECT DISTINCT publish_id, arch, kind, body FROM change_lists),
t AS (SELECT publish_id, arch, kind, unnest(regexp_extract_all(body, '[^ \t\r\n]+')) AS token,
             unnest(range(len(regexp_extract_all(body, '[^ \t\r\n]+')))) AS pos FROM l),
m AS (SELECT publish_id, count(*) AS n FROM t
      WHERE kind = 'new' AND token NOT IN (SELECT sha1 FROM blob_store) GROUP BY publish_id),
a AS (SELECT r.publish_id, r.save_to_platform AS tree, r.repository_name AS repo, r.requested_at,
             CASE WHEN r.testing IS NOT DISTINCT FROM 'true' THEN 'testing'
                  WHEN r.released IS NOT DISTINCT FROM 'true' THEN 'updates' ELSE 'release' END AS channel,
             r.build_for_platform IS NOT DISTINCT FROM 'orbit-server7'
               AND r.testing IS DISTINCT FROM 'true' AS use_debug
      FROM publish_requests r LEFT JOIN m ON m.publish_id = r.publish_id
      WHERE NOT r.mirror_locked AND m.n IS NULL),
x AS (SELECT a.publish_id, a.requested_at, a.tree, a.repo, t.arch, a.channel, a.use_debug,
             b.fullname, b.name, b.sha1, t.pos
      FROM t JOIN a ON a.publish_id = t.publish_id JOIN blob_store b ON b.sha1 = t.token
      WHERE t.kind = 'new' AND (NOT a.use_debug OR ends_with(b.fullname, '.rpm'))),
adds AS (SELECT publish_id, requested_at, tree, repo,
                use_debug AND contains(arg_max(name, pos), 'debuginfo') AS is_debug,
                arch, channel, fullname, arg_max(sha1, pos) AS sha1
         FROM x GROUP BY publish_id, requested_at, tree, repo, arch, channel, use_debug, fullname),
dels AS (SELECT DISTINCT a.publish_id, a.requested_at, a.tree, a.repo, f.is_debug, t.arch, a.channel,
                t.token AS fullname
         FROM t JOIN a ON a.publish_id = t.publish_id
         JOIN (VALUES (false), (true)) f(is_debug) ON NOT f.is_debug OR a.use_debug
         WHERE t.kind = 'old'),
ev AS (SELECT publish_id, requested_at, tree, repo, is_debug, arch, channel, fullname,
              bool_or(removes) AS removes, bool_or(adds) AS adds, max(new_sha1) AS new_sha1
       FROM (SELECT *, true AS removes, false AS adds, CAST(NULL AS VARCHAR) AS new_sha1 FROM dels
             UNION ALL BY NAME
             SELECT publish_id, requested_at, tree, repo, is_debug, arch, channel, fullname,
                    false AS removes, true AS adds, sha1 AS new_sha1 FROM adds)
       GROUP BY ALL),
c AS (SELECT DISTINCT tree, repo, is_debug, arch, channel, fullname, sha1 FROM repo_catalog),
last_ev AS (SELECT tree, repo, is_debug, arch, channel, fullname,
                   arg_max({'adds': adds, 'sha1': new_sha1}, (requested_at, publish_id)) AS e
            FROM ev GROUP BY ALL),
result AS (SELECT * FROM c
           WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.tree = c.tree AND ev.repo = c.repo
                               AND ev.is_debug = c.is_debug AND ev.arch = c.arch
                               AND ev.channel = c.channel AND ev.fullname = c.fullname)
           UNION ALL
           SELECT tree, repo, is_debug, arch, channel, fullname, e.sha1 FROM last_ev WHERE e.adds)
SELECT tree, repo, is_debug, arch, channel, fullname, sha1 FROM result
