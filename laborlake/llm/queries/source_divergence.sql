-- How far each source is from the others of its language, and the ten terms that it favours most.
WITH texts AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), sightings AS MATERIALIZED (
    SELECT row_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), vocabulary AS (
    SELECT lang, term, count(*)::HUGEINT + 2 AS weight FROM sightings GROUP BY ALL HAVING count(DISTINCT row_no) >= 10
), source_groups AS (
    SELECT DISTINCT lang, source FROM texts
), weights AS (
    SELECT lang, source, term, coalesce(n, 0)::HUGEINT + 2 AS weight, vocabulary.weight AS lang_weight
    FROM source_groups
    JOIN vocabulary USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM sightings GROUP BY ALL) USING (lang, source, term)
), shares AS MATERIALIZED (
    SELECT lang, source, term, weight > 2 AS occurs,
        1 + 1000000000 * weight // sum(weight) OVER whole_group AS p,
        1 + 1000000000 * lang_weight // sum(lang_weight) OVER whole_group AS q
    FROM weights
    WINDOW whole_group AS (PARTITION BY lang, source)
), distances AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term
    GROUP BY ALL
), pairs AS (
    SELECT a.lang, a.source, b.source AS item
    FROM source_groups a JOIN source_groups b ON a.lang = b.lang AND a.source <> b.source
), entries AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE occurs AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM entries
QUALIFY part = 'pair' OR rank <= 10
