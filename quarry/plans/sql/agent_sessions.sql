-- Impressions of each agent split where it is idle for more than 30 minutes.
WITH once AS (SELECT DISTINCT imp_id, ua, is_click, shown_at FROM ad_impressions),
allowed AS (SELECT * FROM once i WHERE NOT EXISTS (SELECT 1 FROM ua_blocklist b WHERE b.ua = i.ua)),
gaps AS (
    SELECT *, CASE WHEN shown_at - lag(shown_at) OVER (PARTITION BY ua ORDER BY shown_at, imp_id) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
    FROM allowed
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY ua ORDER BY shown_at, imp_id) AS session FROM gaps)
SELECT ua, min(shown_at) AS session_start, max(shown_at) AS session_end, count(*)::BIGINT AS shows,
       coalesce(sum(CASE WHEN regexp_full_match(trim(is_click), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                             THEN TRY_CAST(trim(is_click) AS DOUBLE) END), 0.0)::DOUBLE AS clicks
FROM numbered GROUP BY ua, session
