-- Word frequencies over the documents table, each document normalised and split on its own:
-- Unicode whitespace runs to one space, lower-case, delete all but a-z, space and apostrophe.
WITH normalized AS (
    SELECT regexp_replace(
               lower(regexp_replace(text, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')),
               '[^a-z '']', '', 'g') AS norm
    FROM documents WHERE text IS NOT NULL
)
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(norm, ' ')) AS word FROM normalized)
GROUP BY word
