-- Lists received more than an hour after their publish request.
WITH l AS (SELECT DISTINCT publish_id, arch, kind, received_at FROM change_lists)
SELECT l.publish_id, l.arch, l.kind, l.received_at,
       (epoch_us(l.received_at) - epoch_us(r.requested_at)) // 1000000 AS delay_seconds
FROM l JOIN publish_requests r ON r.publish_id = l.publish_id
WHERE epoch_us(l.received_at) > epoch_us(r.requested_at) + CAST(3600000000 AS BIGINT)
