-- Mean daily hours per working status, sex and age bracket.
WITH lists AS (
    SELECT tucaseid, telfs, tesex, teage,
           list_value(*COLUMNS('^t(05|1805)')) AS w,
           list_value(*COLUMNS('^t(01|03|11|1801|1803)')) AS p,
           list_value(*COLUMNS('^t(0[0246789]|1[02345679]|18(0[^135]|[^0]))')) AS o
    FROM time_use
),
hours AS (
    SELECT tucaseid, telfs, tesex, teage,
           CASE WHEN len(list_filter(p, lambda x: x IS NULL)) = 0 THEN list_sum(p) / 60.0 END AS primaryNeeds,
           CASE WHEN len(list_filter(w, lambda x: x IS NULL)) = 0 THEN list_sum(w) / 60.0 END AS work,
           CASE WHEN len(list_filter(o, lambda x: x IS NULL)) = 0 THEN list_sum(o) / 60.0 END AS other
    FROM lists
),
summary AS (
    SELECT CASE WHEN telfs IN (1, 2) THEN 'working' ELSE 'not working' END AS working,
           CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
           CASE WHEN teage BETWEEN 15 AND 22 THEN 'young' WHEN teage BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS age,
           primaryNeeds::DOUBLE AS primaryNeeds, work::DOUBLE AS work, other::DOUBLE AS other
    FROM hours WHERE telfs <= 4
)
SELECT working, sex, age,
       round(avg(primaryNeeds), 1) AS primaryNeeds,
       round(avg(work), 1) AS work,
       round(avg(other), 1) AS other
FROM summary
GROUP BY working, sex, age
ORDER BY working, sex, age
