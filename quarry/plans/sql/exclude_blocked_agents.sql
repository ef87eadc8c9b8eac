-- Impressions whose agent is not on the blocklist (a null agent is never blocked).
WITH allowed AS (
    SELECT i.* FROM ad_impressions i
    WHERE NOT EXISTS (SELECT 1 FROM ua_blocklist b WHERE b.ua = i.ua)
)
SELECT imp_id, ua, is_click, shown_at, logged_at FROM allowed
