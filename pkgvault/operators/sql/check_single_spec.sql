-- Top-level, non-hidden spec files per build.
WITH s AS (SELECT DISTINCT build_id, path FROM project_files
           WHERE ends_with(path, '.spec') AND NOT contains(path, '/') AND NOT starts_with(path, '.'))
SELECT b.build_id, count(s.path) AS n_specs, min(s.path) AS spec,
       CASE count(s.path) WHEN 0 THEN 'none' WHEN 1 THEN 'ok' ELSE 'many' END AS verdict
FROM build_runs b LEFT JOIN s ON s.build_id = b.build_id
GROUP BY b.build_id
