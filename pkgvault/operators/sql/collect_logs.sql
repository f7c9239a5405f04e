-- Log files of both stages under stage-prefixed names.
SELECT build_id, stage || '-' || file_name AS log_name, octet_length(content) AS n_bytes
FROM build_artifacts WHERE ends_with(file_name, '.log')
