-- URLs carrying credentials per source and host.
WITH u AS (
  SELECT 'git' AS source, build_id, git_url AS url FROM build_runs
  UNION ALL SELECT 'media', build_id, url FROM build_media)
SELECT source, lower(regexp_extract(url, '://[^/@\s]+@([^/:]*)', 1)) AS host,
       count(*) AS n_urls, count(DISTINCT build_id) AS n_builds
FROM u WHERE regexp_matches(url, '://[^/@\s]+@')
GROUP BY ALL
