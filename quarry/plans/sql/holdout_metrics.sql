-- Hard-prediction areas of the rule 'female survives' against the labels.
WITH c AS (
    SELECT count(*) FILTER (WHERE Survived = 1 AND Sex = 'female')::BIGINT AS tp,
           count(*) FILTER (WHERE Survived <> 1 AND Sex = 'female')::BIGINT AS fp,
           count(*) FILTER (WHERE Survived = 1 AND Sex IS DISTINCT FROM 'female')::BIGINT AS fn,
           count(*) FILTER (WHERE Survived <> 1 AND Sex IS DISTINCT FROM 'female')::BIGINT AS tn
    FROM passengers_train
),
r AS (
    SELECT *, tp + fp + fn + tn AS n,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rec,
           CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS spec,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS prec
    FROM c
)
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN 0.5 ELSE (rec + spec) / 2 END::DOUBLE AS area_roc,
       CASE WHEN tp + fp = 0 THEN (tp + fn) / n
            ELSE rec * prec + (1 - rec) * (prec + (tp + fn) / n) / 2 END::DOUBLE AS area_pr
FROM r
