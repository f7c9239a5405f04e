-- Full package index: stored package files of every partition with header fields.
WITH c AS (SELECT DISTINCT tree, repo, is_debug, arch, channel, fullname, sha1 FROM repo_catalog)
SELECT c.tree, c.repo, c.is_debug, c.arch, c.channel, c.fullname, c.sha1,
       b.name, b.epoch, b.version, b.release, b.provides, b.requires
FROM c JOIN blob_store b ON b.sha1 = c.sha1
WHERE ends_with(c.fullname, '.rpm')
