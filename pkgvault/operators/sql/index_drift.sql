WITH c AS (SELECT DISTINCT tree, repo, is_debug, arch, channel, fullname, sha1 FROM repo_catalog),
i AS (SELECT c.*, 'rebuilt' AS side FROM c JOIN blob_store b ON b.sha1 = c.sha1 WHERE ends_with(c.fullname, '.rpm')
      UNION ALL
      SELECT tree, repo, is_debug, arch, channel, fullname, sha1, 'stored' FROM stored_index),
s AS (SELECT tree, repo, is_debug, arch, channel,
             count(*) FILTER (side = 'stored') AS stored_packages,
             coalesce(bit_xor(CAST('0x' || substr(sha1(fullname || ':' || sha1), 1, 15) AS BIGINT)) FILTER (side = 'stored'), 0) AS stored_checksum,
             count(*) FILTER (side = 'rebuilt') AS rebuilt_packages,
             coalesce(bit_xor(CAST('0x' || substr(sha1(fullname || ':' || sha1), 1, 15) AS BIGINT)) FILTER (side = 'rebuilt'), 0) AS rebuilt_checksum
      FROM i GROUP BY ALL)
SELECT * FROM s WHERE stored_packages <> rebuilt_packages OR stored_checksum <> rebuilt_checksum
