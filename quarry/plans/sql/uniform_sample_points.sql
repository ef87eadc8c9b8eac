-- Forty-five points: the smallest by seeded hash of the question id.
WITH raw AS (
    SELECT line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM posting_lines
),
fields AS (
    SELECT line, len(f) AS n,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS posting_type,
           CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS id,
           f[3] AS accepted_text,
           CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS accepted_answer,
           f[4] AS parent_text,
           CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS parent_id,
           CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS score,
           nullif(f[6], '') AS tags
    FROM raw
),
postings AS (
    SELECT * FROM fields
    WHERE n >= 5 AND posting_type IS NOT NULL AND id IS NOT NULL
      AND NOT (accepted_text <> '' AND accepted_answer IS NULL)
      AND NOT (parent_text <> '' AND parent_id IS NULL)
      AND score IS NOT NULL
      AND NOT (posting_type = 2 AND parent_id IS NULL)
),
best AS (
    SELECT q.id AS qid, q.tags, greatest(a.best, 0)::INTEGER AS high_score
    FROM (SELECT id, max(tags) AS tags FROM postings WHERE posting_type = 1 GROUP BY id) q
    JOIN (SELECT parent_id, max(score) AS best FROM postings WHERE posting_type = 2 GROUP BY parent_id) a
      ON a.parent_id = q.id
),
points AS (
    SELECT qid, ((list_position(['JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS',
                                 'Objective-C', 'Perl', 'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy'], tags) - 1)
                 * 50000)::BIGINT AS x,
           high_score::BIGINT AS y
    FROM best
    WHERE tags IN ('JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS',
                   'Objective-C', 'Perl', 'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy')
)
SELECT qid, x, y FROM points ORDER BY md5('42:' || qid::VARCHAR), qid LIMIT 45
