-- Partitions each admitted publish re-indexes, and how.
WITH l AS (SELECT DISTINCT publish_id, arch, kind, body FROM change_lists),
t AS (SELECT publish_id, arch, kind, unnest(regexp_extract_all(body, '[^ \t\r\n]+')) AS token,
             unnest(range(len(regexp_extract_all(body, '[^ \t\r\n]+')))) AS pos FROM l),
m AS (SELECT publish_id, count(*) AS n FROM t
      WHERE kind = 'new' AND token NOT IN (SELECT sha1 FROM blob_store) GROUP BY publish_id),
a AS (SELECT r.publish_id, r.save_to_platform AS tree, r.repository_name AS repo, r.requested_at,
             CASE WHEN r.testing IS NOT DISTINCT FROM 'true' THEN 'testing'
                  WHEN r.released IS NOT DISTINCT FROM 'true' THEN 'updates' ELSE 'release' END AS channel,
             r.build_for_platform IS NOT DISTINCT FROM 'orbit-server7'
               AND r.testing IS DISTINCT FROM 'true' AS use_debug,
             r.is_container IS NOT DISTINCT FROM 'true' AS is_container,
             r.regenerate_metadata IS NOT DISTINCT FROM 'true' AS regenerate,
             r.save_to_platform, r.repository_name
      FROM publish_requests r LEFT JOIN m ON m.publish_id = r.publish_id
      WHERE NOT r.mirror_locked AND m.n IS NULL),
lists AS (SELECT DISTINCT publish_id, arch FROM t),
arches AS (
  SELECT a.publish_id, l.arch FROM a JOIN lists l ON l.publish_id = a.publish_id
  UNION
  SELECT a.publish_id, x.arch FROM a, (VALUES ('SRPMS'), ('i586'), ('x86_64')) x(arch)
  WHERE a.regenerate AND NOT a.is_container),
base AS (SELECT a.*, arches.arch, CASE WHEN a.regenerate THEN 'full' ELSE 'update' END AS mode
         FROM arches JOIN a ON a.publish_id = arches.publish_id),
parts AS (
  SELECT publish_id, tree, repo, arch, channel, use_debug, mode FROM base
  UNION
  SELECT publish_id, tree, repo, arch, 'testing', use_debug, mode FROM base b
  WHERE regenerate AND EXISTS (SELECT 1 FROM repo_catalog c WHERE c.tree = b.tree AND c.repo = b.repo
                               AND c.arch = b.arch AND c.channel = 'testing' AND NOT c.is_debug))
SELECT DISTINCT publish_id, tree, repo, false AS is_debug, arch, channel, mode FROM parts
UNION
SELECT publish_id, tree, repo, true, arch, channel, mode FROM parts
WHERE use_debug AND channel <> 'testing'
