-- One clean row per impression id whose flag reads as 0 or 1.
SELECT DISTINCT imp_id, ua, (CASE WHEN regexp_full_match(trim(is_click), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(is_click) AS DOUBLE) END)::INTEGER AS is_click, shown_at, logged_at
FROM ad_impressions
WHERE (CASE WHEN regexp_full_match(trim(is_click), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(is_click) AS DOUBLE) END) IN (0, 1)
