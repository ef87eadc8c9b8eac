-- Indicator vectors of class, sex and port, the last category dropped.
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
),
sizes AS (SELECT column_name, count(*) AS m FROM idx GROUP BY column_name),
coded AS (
    SELECT i.column_name, i.value, i.index::INTEGER AS k, s.m FROM idx i JOIN sizes s USING (column_name)
),
vec AS (
    SELECT column_name, value,
           list_transform(range(m - 1), lambda j: CASE WHEN j = k THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS v
    FROM coded
)
SELECT p.PassengerId, c.v AS pclass_vec, s.v AS sex_vec, e.v AS embarked_vec
FROM passengers_train p
JOIN vec c ON c.column_name = 'Pclass' AND c.value = p.Pclass::VARCHAR
JOIN vec s ON s.column_name = 'Sex' AND s.value = p.Sex
JOIN vec e ON e.column_name = 'Embarked' AND e.value = coalesce(p.Embarked, 'S')
