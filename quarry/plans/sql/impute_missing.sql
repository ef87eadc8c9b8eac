-- Ages and fares filled with their means (0 when none), ports with 'S'.
WITH m AS (SELECT coalesce(avg(Age), 0.0) AS mean_age, coalesce(avg(Fare), 0.0) AS mean_fare FROM passengers_train)
SELECT p.PassengerId, p.Survived, p.Pclass, p.Name, p.Sex, coalesce(p.Age, m.mean_age)::DOUBLE AS Age, p.SibSp, p.Parch, p.Ticket,
       coalesce(p.Fare, m.mean_fare)::DOUBLE AS Fare, p.Cabin, coalesce(p.Embarked, 'S') AS Embarked
FROM passengers_train p, m
