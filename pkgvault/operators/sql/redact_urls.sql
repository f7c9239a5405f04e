-- Source URLs with credentials hidden.
SELECT build_id,
       regexp_replace(git_url, '://[^/@\s]+@', '://[FILTERED]@', 'g') AS git_url_redacted,
       regexp_replace(git_url, '://[^/@\s]+@', '://[FILTERED]@', 'g') <> git_url AS has_credentials
FROM build_runs
