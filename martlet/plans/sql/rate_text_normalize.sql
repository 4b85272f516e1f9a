-- Every distinct non-null rate text, normalised, read as a rate map (last value of a repeated
-- key wins; null when it does not read as a JSON object) and counted.
WITH texts AS (
    SELECT current_exchange_rate, replace(upper(current_exchange_rate), '''', '"') AS norm, count(*) AS n
    FROM purchases WHERE current_exchange_rate IS NOT NULL GROUP BY current_exchange_rate
)
SELECT current_exchange_rate, norm AS normalized,
       CASE WHEN json_valid(norm) AND starts_with(ltrim(norm), '{') THEN
           map_from_entries(list_filter(
               list_transform(json_keys(norm), lambda k, i: {'key': k, 'value': CAST(regexp_extract_all(norm, ':\s*([-+0-9.eE]+)', 1)[i] AS DOUBLE)}),
               lambda e, i: NOT list_contains(json_keys(norm)[i + 1:], e.key)))
       END AS rates,
       n AS "rows"
FROM texts
