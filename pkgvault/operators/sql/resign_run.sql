-- Published packages due for re-signing in every repository.
SELECT DISTINCT tree, repo, is_debug, arch, channel, fullname, sha1 FROM repo_catalog
WHERE channel IN ('release', 'updates') AND ends_with(fullname, '.rpm') AND sha1 IS NOT NULL
