-- Per repository and UTC month of the journal: files and bytes added and dropped (replaced or removed), and the net.
WITH j AS (SELECT DISTINCT * FROM publish_journal)
SELECT j.tree, j.repo, date_trunc('month', timezone('UTC', j.logged_at)) AS month,
       count(*) FILTER (WHERE action = 'added') AS n_added,
       count(*) FILTER (WHERE action IN ('replaced', 'removed')) AS n_dropped,
       CAST(coalesce(sum(b.size_bytes) FILTER (WHERE action = 'added'), 0) AS BIGINT) AS bytes_added,
       CAST(coalesce(sum(b.size_bytes) FILTER (WHERE action IN ('replaced', 'removed')), 0) AS BIGINT) AS bytes_dropped,
       count(*) FILTER (WHERE b.size_bytes IS NULL) AS n_unsized,
       CAST(coalesce(sum(b.size_bytes) FILTER (WHERE action = 'added'), 0)
            - coalesce(sum(b.size_bytes) FILTER (WHERE action IN ('replaced', 'removed')), 0) AS BIGINT) AS net_bytes
FROM j LEFT JOIN blob_store b ON b.sha1 = j.sha1
GROUP BY ALL
