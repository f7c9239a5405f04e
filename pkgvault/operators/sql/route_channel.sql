-- Target, channel, debug split and signing per request.
SELECT publish_id, save_to_platform AS tree, repository_name AS repo,
       CASE WHEN testing IS NOT DISTINCT FROM 'true' THEN 'testing'
            WHEN released IS NOT DISTINCT FROM 'true' THEN 'updates' ELSE 'release' END AS channel,
       build_for_platform IS NOT DISTINCT FROM 'orbit-server7'
         AND testing IS DISTINCT FROM 'true' AS use_debug,
       testing IS DISTINCT FROM 'true' AND coalesce(key_present, false) AS sign,
       is_container IS NOT DISTINCT FROM 'true' AS is_container,
       regenerate_metadata IS NOT DISTINCT FROM 'true' AS regenerate
FROM publish_requests
