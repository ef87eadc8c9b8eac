-- What each blocklist line catches exactly, and the agents it misses by letter case or outer blanks.
WITH once AS (SELECT DISTINCT imp_id, ua FROM ad_impressions WHERE ua IS NOT NULL),
agents AS (
    SELECT ua, translate(trim(ua, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose, count(*) AS shows
    FROM once GROUP BY ua
),
lines AS (
    SELECT DISTINCT ua, translate(trim(ua, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose
    FROM ua_blocklist
)
SELECT l.ua,
       coalesce((SELECT sum(shows) FROM agents a WHERE a.ua = l.ua), 0)::BIGINT AS blocked_shows,
       (SELECT count(*) FROM agents a WHERE a.loose = l.loose AND a.ua NOT IN (SELECT ua FROM lines))::BIGINT AS missed_agents,
       coalesce((SELECT sum(shows) FROM agents a WHERE a.loose = l.loose AND a.ua NOT IN (SELECT ua FROM lines)), 0)::BIGINT AS missed_shows
FROM lines l
