-- Files whose latest journal row (added or removed) is an addition.
WITH j AS (SELECT *, row_number() OVER (
             PARTITION BY tree, repo, is_debug, arch, channel, fullname
             ORDER BY logged_at DESC, publish_id DESC, action ASC, sha1 DESC NULLS LAST) AS place
           FROM publish_journal WHERE action IN ('added', 'removed'))
SELECT tree, repo, is_debug, arch, channel, fullname, sha1, publish_id, logged_at
FROM j WHERE place = 1 AND action = 'added'
