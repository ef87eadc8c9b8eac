-- Shows and clicks per agent after the blocklist.
WITH allowed AS (
    SELECT i.* FROM ad_impressions i
    WHERE NOT EXISTS (SELECT 1 FROM ua_blocklist b WHERE b.ua = i.ua)
),
summary AS (
    SELECT ua, count(*)::BIGINT AS shows, coalesce(sum(v), 0.0)::DOUBLE AS clicks
    FROM (SELECT ua, CASE WHEN regexp_full_match(trim(is_click), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(is_click) AS DOUBLE) END AS v FROM allowed)
    GROUP BY ua
)
SELECT ua, shows, clicks FROM summary
