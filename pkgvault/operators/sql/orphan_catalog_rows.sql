-- Catalog rows without a usable content hash.
WITH c AS (SELECT DISTINCT tree, repo, is_debug, arch, channel, fullname, sha1 FROM repo_catalog)
SELECT c.*, 'no_hash' AS reason FROM c WHERE sha1 IS NULL
UNION ALL
SELECT c.*, 'unknown_hash' AS reason FROM c
WHERE sha1 IS NOT NULL AND sha1 NOT IN (SELECT sha1 FROM blob_store)
