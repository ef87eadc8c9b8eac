-- The feature columns of each labelled row as an array of doubles, in column order.
SELECT sample_id, list_value(*COLUMNS('^f[0-9]+$'))::DOUBLE[] AS features, label
FROM labelled_features
