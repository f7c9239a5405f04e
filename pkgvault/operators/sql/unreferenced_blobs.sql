-- Blobs that no catalog row, journal row or pending addition references.
WITH toks AS (
  SELECT unnest(regexp_extract_all(body, '[^ \t\r\n]+')) AS sha1 FROM change_lists WHERE kind = 'new'
), refs AS (
  SELECT sha1 FROM repo_catalog WHERE sha1 IS NOT NULL
  UNION SELECT sha1 FROM publish_journal WHERE sha1 IS NOT NULL
  UNION SELECT sha1 FROM toks
)
SELECT sha1, fullname, size_bytes, uploaded_at FROM blob_store
WHERE sha1 NOT IN (SELECT sha1 FROM refs)
