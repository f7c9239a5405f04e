-- Publishes sharing a target with another publish requested within an hour.
WITH r AS (SELECT publish_id, save_to_platform AS tree, repository_name AS repo, requested_at,
                  CASE WHEN testing IS NOT DISTINCT FROM 'true' THEN 'testing'
                       WHEN released IS NOT DISTINCT FROM 'true' THEN 'updates' ELSE 'release' END AS channel
           FROM publish_requests)
SELECT a.publish_id, a.tree, a.repo, a.channel, count(*) AS n_conflicts, min(b.publish_id) AS first_conflict_id
FROM r a JOIN r b ON a.tree = b.tree AND a.repo = b.repo AND a.channel = b.channel
                 AND a.publish_id <> b.publish_id
                 AND abs(epoch_us(a.requested_at) - epoch_us(b.requested_at)) <= CAST(3600000000 AS BIGINT)
GROUP BY a.publish_id, a.tree, a.repo, a.channel
