-- Monthly journal volume per tree and action (UTC months).
WITH j AS (SELECT DISTINCT * FROM publish_journal)
SELECT date_trunc('month', timezone('UTC', logged_at)) AS month, tree, action,
       count(*) AS n_rows, count(DISTINCT publish_id) AS n_publishes
FROM j GROUP BY ALL
