-- Best answer score per answered question, floored at zero.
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
checked AS (
    SELECT *,
           CASE WHEN n < 5 THEN 'fewer than five fields'
                WHEN posting_type IS NULL THEN 'malformed posting type'
                WHEN id IS NULL THEN 'malformed id'
                WHEN accepted_text <> '' AND accepted_answer IS NULL THEN 'malformed accepted answer'
                WHEN parent_text <> '' AND parent_id IS NULL THEN 'malformed parent id'
                WHEN score IS NULL THEN 'malformed score'
                WHEN posting_type = 2 AND parent_id IS NULL THEN 'answer without parent'
           END AS reason
    FROM fields
),
postings AS (
    SELECT posting_type, id, accepted_answer, parent_id, score, tags FROM checked WHERE reason IS NULL
),
best AS (
    SELECT q.id AS qid, q.tags, greatest(a.best, 0)::INTEGER AS high_score
    FROM (SELECT id, max(tags) AS tags FROM postings WHERE posting_type = 1 GROUP BY id) q
    JOIN (SELECT parent_id, max(score) AS best FROM postings WHERE posting_type = 2 GROUP BY parent_id) a
      ON a.parent_id = q.id
)
SELECT qid, tags, high_score FROM best
