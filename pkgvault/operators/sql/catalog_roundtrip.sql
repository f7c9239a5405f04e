-- The distinct catalog rows, unchanged by storing and reading back.
SELECT DISTINCT tree, repo, is_debug, arch, channel, fullname, sha1 FROM repo_catalog
