-- File names with different content in one tree and architecture.
WITH c AS (SELECT DISTINCT tree, repo, is_debug, arch, channel, fullname, sha1
           FROM repo_catalog WHERE sha1 IS NOT NULL)
SELECT tree, arch, fullname, count(DISTINCT sha1) AS n_hashes,
       count(DISTINCT (repo, is_debug, channel)) AS n_partitions
FROM c GROUP BY tree, arch, fullname HAVING count(DISTINCT sha1) >= 2
