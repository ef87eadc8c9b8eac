-- Features of both passenger tables from preparation fitted on the training rows only.
WITH m AS (SELECT coalesce(avg(Age), 0.0) AS mean_age, coalesce(avg(Fare), 0.0) AS mean_fare FROM passengers_train),
vals AS (
    SELECT 'Pclass' AS column_name, Pclass::VARCHAR AS value FROM passengers_train
    UNION ALL SELECT 'Sex', Sex FROM passengers_train
    UNION ALL SELECT 'Embarked', coalesce(Embarked, 'S') FROM passengers_train
),
idx AS (
    SELECT column_name, value,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::INTEGER AS k
    FROM vals GROUP BY column_name, value
),
sizes AS (SELECT column_name, count(*) AS m FROM idx GROUP BY column_name),
vec AS (
    SELECT i.column_name, i.value,
           list_transform(range(s.m - 1), lambda j: CASE WHEN j = i.k THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS v
    FROM idx i JOIN sizes s USING (column_name)
),
both_tables AS (
    SELECT PassengerId, 'train' AS source, Pclass, Sex, Age, SibSp, Parch, Fare, Embarked FROM passengers_train
    UNION ALL
    SELECT PassengerId, 'score', Pclass, Sex, Age, SibSp, Parch, Fare, Embarked FROM passengers_score
)
SELECT p.PassengerId, p.source,
       list_concat([coalesce(p.Age, m.mean_age), p.SibSp, p.Parch, coalesce(p.Fare, m.mean_fare)]::DOUBLE[],
                   c.v, s.v, e.v) AS features
FROM both_tables p
CROSS JOIN m
JOIN vec c ON c.column_name = 'Pclass' AND c.value = p.Pclass::VARCHAR
JOIN vec s ON s.column_name = 'Sex' AND s.value = p.Sex
JOIN vec e ON e.column_name = 'Embarked' AND e.value = coalesce(p.Embarked, 'S')
