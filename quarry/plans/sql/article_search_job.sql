-- The ten articles with the highest BM25 score for each search, over distinct articles.
WITH parsed AS (
    SELECT line, strpos(line, '</title><text>') - 1 AS i, length(line) AS n FROM article_dump
),
articles AS (
    SELECT DISTINCT substring(line, 15, i - 14) AS title, substring(line, i + 15, n - (i + 14) - 16) AS text
    FROM parsed WHERE i >= 14 AND n - (i + 14) >= 16
),
split AS (SELECT title, text, list_filter(string_split(text, ' '), lambda x: x <> '') AS words FROM articles),
size AS (SELECT count(*) AS total, avg(len(words)) AS mean_length FROM split),
searches AS (
    SELECT query, unnest(string_split(query, ' ')) AS word
    FROM (VALUES ('Java language'), ('Python code released'), ('Scala Haskell'), ('C++ system program'), ('version 数据')) AS v(query)
),
hits AS (
    SELECT query, word, title, text, len(words) AS length, len(list_filter(words, lambda x: x = word)) AS f
    FROM split, searches WHERE list_contains(words, word)
),
known AS (SELECT query, word, count(*) AS n FROM hits GROUP BY query, word),
scored AS (
    SELECT query, title, text,
           round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
    FROM hits JOIN known USING (query, word), size GROUP BY query, title, text
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, title, text) AS rank FROM scored)
SELECT query, rank::INTEGER AS rank, title, score FROM ranked WHERE rank <= 10
