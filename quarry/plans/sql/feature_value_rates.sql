-- Rows, positive rows and positive rate per feature value of the labelled table.
WITH long AS (
    UNPIVOT (SELECT label, COLUMNS('^f[0-9]+$') FROM labelled_features)
    ON COLUMNS('^f[0-9]+$') INTO NAME feature VALUE value
)
SELECT feature, value, count(*)::BIGINT AS rows, count(*) FILTER (WHERE label = 1)::BIGINT AS positives,
       (count(*) FILTER (WHERE label = 1)) / count(*) AS positive_rate
FROM long GROUP BY feature, value
