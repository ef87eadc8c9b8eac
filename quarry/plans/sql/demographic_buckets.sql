-- Demographic labels of every respondent row.
SELECT tucaseid,
       CASE WHEN telfs IN (1, 2) THEN 'working' ELSE 'not working' END AS working,
           CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
           CASE WHEN teage BETWEEN 15 AND 22 THEN 'young' WHEN teage BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS age
FROM time_use
