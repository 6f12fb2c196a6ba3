WITH marked AS (
    SELECT *, list_position(
        [word.pos = 'VERB' AND (word.dep IN ('ROOT', 'conj') OR word.tag = 'VBG') FOR word IN tokens[1:2]], true
    ) AS place
    FROM tagged_sentences
)
SELECT sentence_id, place IS NOT NULL AS is_task, tokens[place].text AS verb, (place - 1)::INTEGER AS verb_position
FROM marked
