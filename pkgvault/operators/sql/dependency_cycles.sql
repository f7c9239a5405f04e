-- Packages in a strongly connected component of two or more packages: those that reach and are reached by another.
WITH RECURSIVE
  idx AS (SELECT DISTINCT c.tree, c.repo, c.arch, c.channel, c.fullname, b.provides, b.requires
          FROM (SELECT DISTINCT tree, repo, is_debug, arch, channel, fullname, sha1 FROM repo_catalog) c
          JOIN blob_store b ON b.sha1 = c.sha1
          WHERE ends_with(c.fullname, '.rpm')),
  needs AS (SELECT DISTINCT tree, repo, arch, channel, fullname AS src, unnest(requires) AS cap FROM idx),
  gives AS (SELECT DISTINCT tree, repo, arch, channel, fullname AS dst, unnest(provides) AS cap FROM idx),
  edge AS (SELECT DISTINCT n.tree, n.repo, n.arch, n.channel, n.src, g.dst
           FROM needs n JOIN gives g
             ON n.tree = g.tree AND n.repo = g.repo AND n.arch = g.arch AND n.channel = g.channel
            AND n.cap = g.cap
           WHERE n.src <> g.dst),
  reach(tree, repo, arch, channel, src, dst) AS (
    SELECT tree, repo, arch, channel, src, dst FROM edge
    UNION
    SELECT r.tree, r.repo, r.arch, r.channel, r.src, e.dst
    FROM reach r
    JOIN edge e ON e.tree = r.tree AND e.repo = r.repo AND e.arch = r.arch
               AND e.channel = r.channel AND e.src = r.dst),
  mutual AS (SELECT a.tree, a.repo, a.arch, a.channel, a.src AS fullname, a.dst AS other
             FROM reach a JOIN reach b
               ON a.tree = b.tree AND a.repo = b.repo AND a.arch = b.arch AND a.channel = b.channel
              AND a.src = b.dst AND a.dst = b.src
             WHERE a.src <> a.dst)
SELECT tree, repo, arch, channel, fullname, least(min(other), fullname) AS cycle_id,
       count(*) + 1 AS size
FROM mutual
GROUP BY tree, repo, arch, channel, fullname
