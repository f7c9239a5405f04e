-- Content hashes published under several file names.
WITH c AS (SELECT DISTINCT tree, repo, is_debug, arch, channel, fullname, sha1
           FROM repo_catalog WHERE sha1 IS NOT NULL)
SELECT sha1, count(DISTINCT fullname) AS n_names, count(*) AS n_rows
FROM c GROUP BY sha1 HAVING count(DISTINCT fullname) >= 2
