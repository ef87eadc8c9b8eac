-- Hours per activity group of every respondent row.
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
)
SELECT tucaseid, primaryNeeds::DOUBLE AS primaryNeeds, work::DOUBLE AS work, other::DOUBLE AS other FROM hours
