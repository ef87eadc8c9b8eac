-- One row per listed term and article mentioning it.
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
)
SELECT term, title, text FROM mentions
