-- Per UTC day of request: lists, largest delay and late lists.
WITH l AS (SELECT DISTINCT * FROM change_lists),
j AS (SELECT l.*, r.requested_at, epoch_us(l.received_at) - epoch_us(r.requested_at) AS d
      FROM l JOIN publish_requests r ON r.publish_id = l.publish_id)
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS n_lists,
       max(floor(d / 1000000))::BIGINT AS max_delay_seconds,
       count(*) FILTER (WHERE d > CAST(3600000000 AS BIGINT)) AS n_late
FROM j GROUP BY ALL
