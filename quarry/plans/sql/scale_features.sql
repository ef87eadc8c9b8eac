-- Every feature divided by its sample standard deviation over all rows (0 where it is 0).
WITH numbered AS (SELECT row_number() OVER () AS rid, * FROM labelled_features),
long AS (
    UNPIVOT (SELECT rid, sample_id, label, COLUMNS('^f[0-9]+$') FROM numbered)
    ON COLUMNS('^f[0-9]+$') INTO NAME feature VALUE value
),
sd AS (SELECT feature, stddev_samp(value) AS sd FROM long GROUP BY feature)
SELECT l.sample_id,
       list(CASE WHEN s.sd IS NULL OR s.sd = 0 THEN 0.0 ELSE l.value / s.sd END ORDER BY l.feature)::DOUBLE[] AS scaled,
       l.label
FROM long l JOIN sd s USING (feature)
GROUP BY l.rid, l.sample_id, l.label
