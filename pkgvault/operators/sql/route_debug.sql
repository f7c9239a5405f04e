-- Added hashes resolved to packages and routed to debug or main.
WITH l AS (SELECT DISTINCT publish_id, arch, kind, body FROM change_lists),
t AS (SELECT publish_id, arch, kind, unnest(regexp_extract_all(body, '[^ \t\r\n]+')) AS token,
             unnest(range(len(regexp_extract_all(body, '[^ \t\r\n]+')))) AS pos FROM l),
r AS (SELECT publish_id, build_for_platform IS NOT DISTINCT FROM 'orbit-server7'
               AND testing IS DISTINCT FROM 'true' AS use_debug FROM publish_requests)
SELECT t.publish_id, t.arch, t.pos, b.sha1, b.fullname, b.name,
       r.use_debug AND contains(b.name, 'debuginfo') AS is_debug
FROM t JOIN r ON r.publish_id = t.publish_id JOIN blob_store b ON b.sha1 = t.token
WHERE t.kind = 'new' AND (NOT r.use_debug OR ends_with(b.fullname, '.rpm'))
