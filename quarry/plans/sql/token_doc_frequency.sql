-- Articles containing each distinct non-empty token.
WITH parsed AS (
    SELECT line, strpos(line, '</title><text>') - 1 AS i, length(line) AS n FROM article_dump
),
articles AS (
    SELECT substring(line, 15, i - 14) AS title,
           substring(line, i + 15, n - (i + 14) - 16) AS text
    FROM parsed WHERE i >= 14 AND n - (i + 14) >= 16
),
toks AS (SELECT DISTINCT a.rid, t.token
         FROM (SELECT row_number() OVER () AS rid, text FROM articles) a,
              unnest(string_split(a.text, ' ')) AS t(token)
         WHERE t.token <> '')
SELECT token, count(*)::BIGINT AS n_docs FROM toks GROUP BY token
