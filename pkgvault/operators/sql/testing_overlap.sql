-- Main testing packages already published unchanged in release or updates.
WITH c AS (SELECT DISTINCT tree, repo, is_debug, arch, channel, fullname, sha1 FROM repo_catalog)
SELECT t.tree, t.repo, t.arch, t.fullname,
       CASE WHEN bool_or(p.channel = 'updates') THEN 'updates' ELSE 'release' END AS in_channel
FROM c t JOIN c p
  ON p.tree = t.tree AND p.repo = t.repo AND p.arch = t.arch AND p.fullname = t.fullname
 AND p.sha1 = t.sha1 AND p.channel IN ('release', 'updates')
WHERE t.channel = 'testing' AND NOT t.is_debug
GROUP BY t.tree, t.repo, t.arch, t.fullname, t.sha1
