-- Package count and XOR checksum of the full index per partition.
WITH c AS (SELECT DISTINCT tree, repo, is_debug, arch, channel, fullname, sha1 FROM repo_catalog),
i AS (SELECT c.* FROM c JOIN blob_store b ON b.sha1 = c.sha1 WHERE ends_with(c.fullname, '.rpm'))
SELECT tree, repo, is_debug, arch, channel, count(*) AS n_packages,
       bit_xor(CAST('0x' || substr(sha1(fullname || ':' || sha1), 1, 15) AS BIGINT)) AS checksum
FROM i GROUP BY tree, repo, is_debug, arch, channel
