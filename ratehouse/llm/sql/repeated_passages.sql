WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, md5(string_agg(word, ' ') OVER ahead), NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
starts AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS is_repeated FROM windows),
kept AS (
    SELECT doc_id, word, place FROM starts
    QUALIFY NOT bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
),
texts AS (SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM kept GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN texts USING (doc_id)
