-- Content address and size of every artifact.
SELECT build_id, stage, file_name, sha1(content) AS sha1, octet_length(content) AS size_bytes
FROM build_artifacts
