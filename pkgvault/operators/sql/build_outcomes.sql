-- Outcome and exit code per build; first failing check wins.
WITH s AS (SELECT DISTINCT build_id, path FROM project_files
           WHERE ends_with(path, '.spec') AND NOT contains(path, '/') AND NOT starts_with(path, '.')),
n AS (SELECT b.*, (SELECT count(*) FROM s WHERE s.build_id = b.build_id) AS n_specs FROM build_runs b),
o AS (SELECT *, CASE WHEN n_specs = 0 THEN 'no_spec' WHEN n_specs > 1 THEN 'many_specs'
                     WHEN srpm_code IS NULL OR srpm_code <> 0 THEN 'srpm_failed'
                     WHEN rpm_code IS NULL OR rpm_code <> 0 THEN 'rpm_failed'
                     WHEN test_code IS NULL OR test_code <> 0 THEN 'test_failed'
                     ELSE 'success' END AS outcome FROM n),
x AS (SELECT *, CASE outcome WHEN 'success' THEN 0 WHEN 'test_failed' THEN 5 ELSE 1 END AS exit_code FROM o)
SELECT build_id, outcome, exit_code, exit_code IN (0, 5) AS has_manifest FROM x
