-- Adjacent token pairs inside each document of the documents table.
WITH normalized AS (
    SELECT doc_id, regexp_replace(
               lower(regexp_replace(text, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')),
               '[^a-z '']', '', 'g') AS norm
    FROM documents WHERE text IS NOT NULL
),
tokens AS (
    SELECT doc_id, string_split(norm, ' ') AS t FROM normalized
),
positions AS (
    SELECT doc_id, t, unnest(range(1, len(t))) AS i FROM tokens
)
SELECT t[i] || ' ' || t[i + 1] AS bigram, count(*) AS count
FROM positions GROUP BY bigram
