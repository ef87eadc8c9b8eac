-- Exact ROC area of every feature used as a score: wins plus half the ties over all pairs.
WITH long AS (
    UNPIVOT (SELECT label, COLUMNS('^f[0-9]+$') FROM labelled_features)
    ON COLUMNS('^f[0-9]+$') INTO NAME feature VALUE value
),
counts AS (
    SELECT feature, value,
           count(*) FILTER (WHERE label = 1) AS pos,
           count(*) FILTER (WHERE label = 0) AS neg
    FROM long GROUP BY feature, value
),
ranked AS (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY feature ORDER BY value
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below,
           sum(pos) OVER (PARTITION BY feature) AS np,
           sum(neg) OVER (PARTITION BY feature) AS nn
    FROM counts
)
SELECT feature,
       CASE WHEN max(np) > 0 AND max(nn) > 0
            THEN sum(pos * (below + 0.5 * neg)) / (max(np) * max(nn)) END::DOUBLE AS auc
FROM ranked GROUP BY feature
