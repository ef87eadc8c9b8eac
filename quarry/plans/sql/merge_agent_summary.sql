-- The merged per-agent summary equals the distinct-impression summary after the blocklist.
WITH once AS (SELECT DISTINCT imp_id, ua, is_click FROM ad_impressions),
allowed AS (SELECT * FROM once i WHERE NOT EXISTS (SELECT 1 FROM ua_blocklist b WHERE b.ua = i.ua))
SELECT ua, count(*)::BIGINT AS shows,
       coalesce(sum(CASE WHEN regexp_full_match(trim(is_click), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(is_click) AS DOUBLE) END), 0.0)::DOUBLE AS clicks
FROM allowed GROUP BY ua
