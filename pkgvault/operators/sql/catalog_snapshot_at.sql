-- The catalog as it stood at 2026-07-01 00:00 UTC: publishes first logged after it undone, latest first.
WITH picked AS (SELECT publish_id FROM publish_journal GROUP BY publish_id
                HAVING min(logged_at) > TIMESTAMPTZ '2026-07-01 00:00:00+00'),
chosen AS (SELECT j.*, max(j.logged_at) OVER (PARTITION BY j.publish_id) AS t_pub
           FROM publish_journal j WHERE j.publish_id IN (SELECT publish_id FROM picked)),
per AS (SELECT tree, repo, is_debug, arch, channel, fullname, publish_id, t_pub,
               bool_or(action <> 'added') AS restores,
               arg_min_null(sha1, logged_at) FILTER (WHERE action <> 'added') AS old_sha1
        FROM chosen GROUP BY ALL),
fin AS (SELECT tree, repo, is_debug, arch, channel, fullname,
               arg_min({'r': restores, 's': old_sha1}, (t_pub, publish_id)) AS e
        FROM per GROUP BY ALL),
c AS (SELECT DISTINCT tree, repo, is_debug, arch, channel, fullname, sha1 FROM repo_catalog)
SELECT * FROM c
WHERE NOT EXISTS (SELECT 1 FROM fin WHERE fin.tree = c.tree AND fin.repo = c.repo
                    AND fin.is_debug = c.is_debug AND fin.arch = c.arch
                    AND fin.channel = c.channel AND fin.fullname = c.fullname)
UNION ALL
SELECT tree, repo, is_debug, arch, channel, fullname, e.s FROM fin WHERE e.r
