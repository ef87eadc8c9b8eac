-- Index of every class, sex and port value: most frequent first, ties by text.
WITH vals AS (
    SELECT 'Pclass' AS column_name, Pclass::VARCHAR AS value FROM passengers_train
    UNION ALL SELECT 'Sex', Sex FROM passengers_train
    UNION ALL SELECT 'Embarked', coalesce(Embarked, 'S') FROM passengers_train
),
idx AS (
    SELECT column_name, value,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::DOUBLE AS index,
           count(*)::BIGINT AS frequency
    FROM vals GROUP BY column_name, value
)
SELECT column_name, value, index, frequency FROM idx
