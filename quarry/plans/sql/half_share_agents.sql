-- Heaviest agents whose running total stays within half of all shows.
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
cum AS (
    SELECT s.ua, s.shows, s.clicks,
           (SELECT sum(t.shows) FROM summary t WHERE t.shows >= s.shows)::BIGINT AS cum_shows
    FROM summary s
),
total AS (SELECT sum(shows)::BIGINT AS total_shows FROM summary),
kept AS (SELECT cum.* FROM cum, total WHERE cum.cum_shows <= floor(total.total_shows / 2))
SELECT kept.ua, kept.shows, kept.clicks, kept.cum_shows,
       (SELECT max(cum_shows) FROM kept)::BIGINT AS covered_shows,
       total.total_shows
FROM kept, total
