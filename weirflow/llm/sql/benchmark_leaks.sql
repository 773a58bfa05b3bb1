-- Every document is laid against every item at every shift; 11 of 13 words in a row must agree.
-- Ids are taken to be unique and not null.
WITH texts AS (
    SELECT kind, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (
        SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark
    )
), words AS (
    SELECT
        kind, id, len(words) AS size,
        unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
    FROM texts
), agreeing AS (
    SELECT
        ours.id AS doc_id, theirs.id AS item_id, least(theirs.size, 11) AS needed,
        list_sort(list(ours.place)) AS places
    FROM words AS ours JOIN words AS theirs USING (word)
    WHERE ours.kind = 'document' AND theirs.kind = 'item' AND theirs.size >= 8
    GROUP BY ours.id, theirs.id, theirs.size, ours.place - theirs.place
    HAVING count(*) >= least(theirs.size, 11)
), windows AS (
    SELECT doc_id, item_id, unnest(places) AS first_word, unnest(places[needed:]) AS last_word
    FROM agreeing
), found AS (
    SELECT
        doc_id, count(DISTINCT item_id) AS n_items, min(item_id) AS item_id,
        min(first_word) AS first_word, max(last_word) AS last_word
    FROM windows
    WHERE last_word - first_word < 13
    GROUP BY doc_id
)
SELECT
    doc_id, n_items IS NOT NULL AS contaminated, coalesce(n_items, 0) AS n_items,
    item_id, first_word, last_word
FROM documents LEFT JOIN found USING (doc_id)
