-- Whole-log totals after the blocklist.
WITH allowed AS (
    SELECT i.* FROM ad_impressions i
    WHERE NOT EXISTS (SELECT 1 FROM ua_blocklist b WHERE b.ua = i.ua)
),
vals AS (SELECT ua, CASE WHEN regexp_full_match(trim(is_click), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(is_click) AS DOUBLE) END AS v FROM allowed)
SELECT count(*)::BIGINT AS shows,
       count(v)::BIGINT AS flagged,
       coalesce(sum(v), 0.0)::DOUBLE AS clicks,
       CASE WHEN count(v) = 0 THEN 0.0 ELSE sum(v) / count(v) END::DOUBLE AS mean_click,
       count(DISTINCT ua)::BIGINT AS agents
FROM vals
