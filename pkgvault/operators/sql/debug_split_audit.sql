-- Indexed packages on the wrong side of their tree's debug split.
WITH c AS (SELECT DISTINCT tree, repo, is_debug, arch, channel, fullname, sha1 FROM repo_catalog),
i AS (SELECT c.*, b.name FROM c JOIN blob_store b ON b.sha1 = c.sha1 WHERE ends_with(c.fullname, '.rpm')),
e AS (SELECT *, (tree = 'orbit-server7' AND channel <> 'testing' AND contains(name, 'debuginfo')) AS expected FROM i)
SELECT tree, repo, is_debug, arch, channel, fullname,
       CASE WHEN expected THEN 'debug_in_main' ELSE 'main_in_debug' END AS problem
FROM e WHERE is_debug <> expected
