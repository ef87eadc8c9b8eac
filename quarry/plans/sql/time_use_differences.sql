-- Mean hours of two groups compared, with the t value for unequal variances.
WITH lists AS (
    SELECT tucaseid, telfs, tesex, teage,
           list_value(*COLUMNS('^t(05|1805)')) AS w,
           list_value(*COLUMNS('^t(01|03|11|1801|1803)')) AS p,
           list_value(*COLUMNS('^t(0[0246789]|1[02345679]|18(0[^135]|[^0]))')) AS o
    FROM (SELECT DISTINCT * FROM time_use)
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
),
long AS (
    SELECT dimension, grp, activity, hours
    FROM (
        SELECT unnest([{d: 'sex', g: sex}, {d: 'working', g: working}, {d: 'age', g: age}]) AS pair,
               [{a: 'primaryNeeds', h: primaryNeeds}, {a: 'work', h: work}, {a: 'other', h: other}] AS cells
        FROM summary
    ), LATERAL (SELECT pair.d AS dimension, pair.g AS grp), LATERAL (SELECT c.a AS activity, c.h AS hours FROM (SELECT unnest(cells) AS c))
),
pairs(dimension, group_a, group_b) AS (VALUES ('sex', 'male', 'female'), ('working', 'working', 'not working'),
    ('age', 'young', 'active'), ('age', 'young', 'elder'), ('age', 'active', 'elder')),
activities(activity) AS (VALUES ('primaryNeeds'), ('work'), ('other')),
stats AS (
    SELECT p.*, a.activity,
           count(hours) FILTER (WHERE grp = group_a) AS n_a, count(hours) FILTER (WHERE grp = group_b) AS n_b,
           avg(hours) FILTER (WHERE grp = group_a) AS mean_a, avg(hours) FILTER (WHERE grp = group_b) AS mean_b,
           var_samp(hours) FILTER (WHERE grp = group_a) AS var_a, var_samp(hours) FILTER (WHERE grp = group_b) AS var_b
    FROM pairs p CROSS JOIN activities a LEFT JOIN long l ON l.dimension = p.dimension AND l.activity = a.activity
    GROUP BY ALL
),
errors AS (
    SELECT *, mean_a - mean_b AS difference, CASE WHEN n_a > 1 AND n_b > 1 THEN sqrt(var_a / n_a + var_b / n_b) END AS std_error FROM stats
)
SELECT dimension, group_a, group_b, activity, n_a, n_b, mean_a, mean_b, difference, std_error,
       CASE WHEN std_error <> 0 THEN difference / std_error END AS t_value
FROM errors
