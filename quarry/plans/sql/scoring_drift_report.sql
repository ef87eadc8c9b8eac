-- Largest gap between the distributions of each model input in the two passenger tables.
WITH train AS (SELECT DISTINCT * FROM passengers_train)
    SELECT 'Age' AS feature, (SELECT avg((Age IS NULL)::INT) FROM train) AS train_null_share,
           (SELECT avg((Age IS NULL)::INT) FROM passengers_score) AS score_null_share,
           (SELECT max(abs((SELECT avg((t.Age <= v)::INT) FROM train t WHERE t.Age IS NOT NULL)
                           - (SELECT avg((s.Age <= v)::INT) FROM passengers_score s WHERE s.Age IS NOT NULL)))
            FROM (SELECT DISTINCT Age AS v FROM train UNION SELECT DISTINCT Age FROM passengers_score)) AS distance UNION ALL
    SELECT 'SibSp' AS feature, (SELECT avg((SibSp IS NULL)::INT) FROM train) AS train_null_share,
           (SELECT avg((SibSp IS NULL)::INT) FROM passengers_score) AS score_null_share,
           (SELECT max(abs((SELECT avg((t.SibSp <= v)::INT) FROM train t WHERE t.SibSp IS NOT NULL)
                           - (SELECT avg((s.SibSp <= v)::INT) FROM passengers_score s WHERE s.SibSp IS NOT NULL)))
            FROM (SELECT DISTINCT SibSp AS v FROM train UNION SELECT DISTINCT SibSp FROM passengers_score)) AS distance UNION ALL
    SELECT 'Parch' AS feature, (SELECT avg((Parch IS NULL)::INT) FROM train) AS train_null_share,
           (SELECT avg((Parch IS NULL)::INT) FROM passengers_score) AS score_null_share,
           (SELECT max(abs((SELECT avg((t.Parch <= v)::INT) FROM train t WHERE t.Parch IS NOT NULL)
                           - (SELECT avg((s.Parch <= v)::INT) FROM passengers_score s WHERE s.Parch IS NOT NULL)))
            FROM (SELECT DISTINCT Parch AS v FROM train UNION SELECT DISTINCT Parch FROM passengers_score)) AS distance UNION ALL
    SELECT 'Fare' AS feature, (SELECT avg((Fare IS NULL)::INT) FROM train) AS train_null_share,
           (SELECT avg((Fare IS NULL)::INT) FROM passengers_score) AS score_null_share,
           (SELECT max(abs((SELECT avg((t.Fare <= v)::INT) FROM train t WHERE t.Fare IS NOT NULL)
                           - (SELECT avg((s.Fare <= v)::INT) FROM passengers_score s WHERE s.Fare IS NOT NULL)))
            FROM (SELECT DISTINCT Fare AS v FROM train UNION SELECT DISTINCT Fare FROM passengers_score)) AS distance UNION ALL
    SELECT 'Pclass', (SELECT avg((Pclass IS NULL)::INT) FROM train), (SELECT avg((Pclass IS NULL)::INT) FROM passengers_score),
           (SELECT sum(abs((SELECT avg((t.Pclass = v)::INT) FROM train t WHERE t.Pclass IS NOT NULL)
                           - (SELECT avg((s.Pclass = v)::INT) FROM passengers_score s WHERE s.Pclass IS NOT NULL))) / 2
            FROM (SELECT DISTINCT Pclass AS v FROM train UNION SELECT DISTINCT Pclass FROM passengers_score) WHERE v IS NOT NULL) UNION ALL
    SELECT 'Sex', (SELECT avg((Sex IS NULL)::INT) FROM train), (SELECT avg((Sex IS NULL)::INT) FROM passengers_score),
           (SELECT sum(abs((SELECT avg((t.Sex = v)::INT) FROM train t WHERE t.Sex IS NOT NULL)
                           - (SELECT avg((s.Sex = v)::INT) FROM passengers_score s WHERE s.Sex IS NOT NULL))) / 2
            FROM (SELECT DISTINCT Sex AS v FROM train UNION SELECT DISTINCT Sex FROM passengers_score) WHERE v IS NOT NULL) UNION ALL
    SELECT 'Embarked', (SELECT avg((Embarked IS NULL)::INT) FROM train), (SELECT avg((Embarked IS NULL)::INT) FROM passengers_score),
           (SELECT sum(abs((SELECT avg((t.Embarked = v)::INT) FROM train t WHERE t.Embarked IS NOT NULL)
                           - (SELECT avg((s.Embarked = v)::INT) FROM passengers_score s WHERE s.Embarked IS NOT NULL))) / 2
            FROM (SELECT DISTINCT Embarked AS v FROM train UNION SELECT DISTINCT Embarked FROM passengers_score) WHERE v IS NOT NULL)
