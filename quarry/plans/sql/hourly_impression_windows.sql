-- Hourly shows and clicks by display time, impressions logged within six hours.
WITH once AS (SELECT DISTINCT imp_id, is_click, shown_at, logged_at FROM ad_impressions)
SELECT time_bucket(INTERVAL 1 HOUR, shown_at::TIMESTAMP) AS window_start,
       count(*)::BIGINT AS shows,
       coalesce(sum(CASE WHEN regexp_full_match(trim(is_click), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(is_click) AS DOUBLE) END), 0.0)::DOUBLE AS clicks
FROM once
WHERE logged_at <= shown_at + INTERVAL 6 HOUR
GROUP BY 1
