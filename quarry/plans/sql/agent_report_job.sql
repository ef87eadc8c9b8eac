-- The whole click report returns the top-five CTR table.
WITH allowed AS (
    SELECT i.* FROM ad_impressions i
    WHERE NOT EXISTS (SELECT 1 FROM ua_blocklist b WHERE b.ua = i.ua)
),
summary AS (
    SELECT ua, count(*)::BIGINT AS shows, coalesce(sum(v), 0.0)::DOUBLE AS clicks
    FROM (SELECT ua, CASE WHEN regexp_full_match(trim(is_click), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(is_click) AS DOUBLE) END AS v FROM allowed)
    GROUP BY ua
),
ranked AS (
    SELECT ua, shows, clicks, clicks / shows AS ctr,
           row_number() OVER (ORDER BY clicks / shows DESC, ua ASC NULLS FIRST) AS rank
    FROM summary WHERE shows > 5
)
SELECT rank::INTEGER AS rank, ua, shows, clicks, ctr FROM ranked WHERE rank <= 5
