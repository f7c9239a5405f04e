-- Package names present under several file names in one partition.
WITH c AS (SELECT DISTINCT tree, repo, is_debug, arch, channel, fullname, sha1 FROM repo_catalog),
i AS (SELECT c.*, b.name FROM c JOIN blob_store b ON b.sha1 = c.sha1 WHERE ends_with(c.fullname, '.rpm'))
SELECT tree, repo, is_debug, arch, channel, name, count(DISTINCT fullname) AS n_files,
       list_sort(list(DISTINCT fullname)) AS fullnames
FROM i GROUP BY tree, repo, is_debug, arch, channel, name
HAVING count(DISTINCT fullname) >= 2
