-- Files on which the stored index and a full rebuild of the catalog disagree.
WITH r AS (SELECT DISTINCT tree, repo, is_debug, arch, channel, fullname, sha1 FROM repo_catalog
           WHERE ends_with(fullname, '.rpm') AND sha1 IN (SELECT sha1 FROM blob_store))
SELECT coalesce(s.tree, r.tree) AS tree, coalesce(s.repo, r.repo) AS repo,
       coalesce(s.is_debug, r.is_debug) AS is_debug, coalesce(s.arch, r.arch) AS arch,
       coalesce(s.channel, r.channel) AS channel, coalesce(s.fullname, r.fullname) AS fullname,
       s.sha1 AS stored_sha1, r.sha1 AS rebuilt_sha1
FROM stored_index s FULL JOIN r
  ON s.tree = r.tree AND s.repo = r.repo AND s.is_debug = r.is_debug AND s.arch = r.arch
 AND s.channel = r.channel AND s.fullname = r.fullname
WHERE s.sha1 IS DISTINCT FROM r.sha1
