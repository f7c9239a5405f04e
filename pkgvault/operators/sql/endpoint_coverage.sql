-- Media entries that match no endpoint (user information and one trailing slash ignored).
WITH m AS (SELECT DISTINCT ON (build_id, pos) build_id, pos, name, url,
             regexp_replace(regexp_replace(url, '^([^:/]*://)[^/@]*@', '\1'), '/$', '') AS n
           FROM build_media),
e AS (SELECT DISTINCT regexp_replace(regexp_replace(url, '^([^:/]*://)[^/@]*@', '\1'), '/$', '') AS n
      FROM repo_endpoints)
SELECT build_id, pos, name, url FROM m WHERE n NOT IN (SELECT n FROM e)
