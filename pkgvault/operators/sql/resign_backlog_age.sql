WITH due AS (SELECT tree, repo, is_debug, arch, channel, fullname, sha1, min(listed_at) AS listed_at
             FROM repo_catalog
             WHERE channel IN ('release', 'updates') AND ends_with(fullname, '.rpm') AND sha1 IS NOT NULL
             GROUP BY ALL),
latest AS (SELECT max(listed_at) AS as_of FROM repo_catalog)
SELECT due.*, CAST(floor((epoch_us(as_of) - epoch_us(listed_at)) / 86400000000) AS BIGINT) AS age_days,
       rank() OVER (PARTITION BY tree, repo, channel ORDER BY listed_at) AS position
FROM due, latest
