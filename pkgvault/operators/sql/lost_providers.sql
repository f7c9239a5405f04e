-- Requirements nothing in their group provides, with the publish that removed the last provider.
WITH i AS (SELECT DISTINCT c.tree, c.repo, c.arch, c.channel, c.is_debug, c.fullname, b.provides, b.requires
           FROM repo_catalog c JOIN blob_store b ON b.sha1 = c.sha1 WHERE ends_with(c.fullname, '.rpm')),
p AS (SELECT DISTINCT tree, repo, arch, channel, unnest(provides) AS requirement FROM i),
q AS (SELECT DISTINCT tree, repo, arch, channel, is_debug, fullname, unnest(requires) AS requirement FROM i),
u AS (SELECT tree, repo, arch, channel, requirement, count(*) AS n_packages FROM q
      ANTI JOIN p USING (tree, repo, arch, channel, requirement)
      WHERE requirement IS NOT NULL GROUP BY ALL),
j AS (SELECT DISTINCT tree, repo, arch, channel, fullname, logged_at, publish_id,
             CASE WHEN b.sha1 IS NOT NULL THEN b.provides
                  WHEN ends_with(fullname, '.rpm')
                  THEN [regexp_extract(fullname, '(?s)^(.*)-[^-]*-[^-]*$', 1)] END AS provides
      FROM (SELECT * FROM publish_journal WHERE action IN ('removed', 'replaced')) g
      LEFT JOIN (SELECT sha1, provides FROM blob_store) b ON b.sha1 = g.sha1),
l AS (SELECT tree, repo, arch, channel, fullname, logged_at, publish_id, unnest(provides) AS requirement FROM j),
w AS (SELECT *, row_number() OVER (PARTITION BY tree, repo, arch, channel, requirement
                                   ORDER BY logged_at DESC, publish_id DESC, fullname) AS place
      FROM l WHERE requirement <> '')
SELECT u.*, w.publish_id, w.logged_at AS lost_at, w.fullname AS last_provider
FROM u LEFT JOIN w ON w.place = 1 AND u.tree = w.tree AND u.repo = w.repo AND u.arch = w.arch
                  AND u.channel = w.channel AND u.requirement = w.requirement
