-- Articles and questions per listed language, with mean ranks for ties and their correlation.
WITH parsed AS (
    SELECT line, strpos(line, '</title><text>') - 1 AS i, length(line) AS n FROM article_dump
),
articles AS (
    SELECT substring(line, 15, i - 14) AS title,
           substring(line, i + 15, n - (i + 14) - 16) AS text
    FROM parsed WHERE i >= 14 AND n - (i + 14) >= 16
),
terms(term) AS (VALUES ('JavaScript'), ('Java'), ('PHP'), ('Python'), ('C#'), ('C++'), ('Ruby'), ('CSS'),
    ('Objective-C'), ('Perl'), ('Scala'), ('Haskell'), ('MATLAB'), ('Clojure'), ('Groovy')),
mentions AS (
    SELECT t.term, a.title, a.text FROM articles a, terms t
    WHERE list_contains(string_split(a.text, ' '), t.term)
),
counts AS (
    SELECT t.term, (SELECT count(*) FROM mentions m WHERE m.term = t.term)::BIGINT AS n_docs FROM terms t
),
raw AS (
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
counted AS (
    SELECT term, n_docs, (SELECT count(DISTINCT id) FROM postings p WHERE p.posting_type = 1 AND p.tags = term)::BIGINT AS n_questions
    FROM counts
),
ranks AS (
    SELECT term, n_docs, n_questions,
           (SELECT count(*) FILTER (WHERE o.n_docs > b.n_docs) + (count(*) FILTER (WHERE o.n_docs = b.n_docs) + 1) / 2.0 FROM counted o)::DOUBLE AS docs_rank,
           (SELECT count(*) FILTER (WHERE o.n_questions > b.n_questions) + (count(*) FILTER (WHERE o.n_questions = b.n_questions) + 1) / 2.0 FROM counted o)::DOUBLE AS questions_rank
    FROM counted b
)
SELECT *, (SELECT CASE WHEN count(DISTINCT docs_rank) > 1 AND count(DISTINCT questions_rank) > 1 THEN corr(docs_rank, questions_rank) END FROM ranks) AS rank_correlation
FROM ranks
