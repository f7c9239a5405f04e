-- Exit code per earlier publish: the first non-zero result in partition order.
WITH r AS (SELECT DISTINCT * FROM index_results),
k AS (SELECT *, (CASE arch WHEN 'SRPMS' THEN 0 WHEN 'i586' THEN 1 WHEN 'x86_64' THEN 2 ELSE 3 END) AS ar,
             (CASE channel WHEN 'release' THEN 0 WHEN 'updates' THEN 1 WHEN 'testing' THEN 2 ELSE 3 END) AS cr
      FROM r),
e AS (SELECT publish_id, coalesce(arg_min(code, (ar, is_debug, cr)) FILTER (WHERE code IS NOT NULL AND code <> 0), 0) AS exit_code
      FROM k GROUP BY publish_id)
SELECT publish_id, CAST(exit_code AS INTEGER) AS exit_code, exit_code <> 0 AS needs_revert FROM e
