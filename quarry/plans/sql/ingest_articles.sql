-- Accepted dump lines split into title and text.
WITH parsed AS (
    SELECT line, strpos(line, '</title><text>') - 1 AS i, length(line) AS n FROM article_dump
),
articles AS (
    SELECT substring(line, 15, i - 14) AS title,
           substring(line, i + 15, n - (i + 14) - 16) AS text
    FROM parsed WHERE i >= 14 AND n - (i + 14) >= 16
)
SELECT title, text FROM articles
