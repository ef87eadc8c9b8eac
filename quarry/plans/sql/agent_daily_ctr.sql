-- Click-through rate per agent and UTC day of display over distinct impressions after the blocklist.
WITH once AS (SELECT DISTINCT imp_id, ua, is_click, shown_at FROM ad_impressions),
allowed AS (SELECT * FROM once i WHERE NOT EXISTS (SELECT 1 FROM ua_blocklist b WHERE b.ua = i.ua)),
daily AS (
    SELECT ua, (shown_at AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS shows,
           coalesce(sum(CASE WHEN regexp_full_match(trim(is_click), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                             THEN TRY_CAST(trim(is_click) AS DOUBLE) END), 0.0)::DOUBLE AS clicks
    FROM allowed GROUP BY 1, 2
)
SELECT ua, day, shows, clicks, clicks / shows AS ctr FROM daily
