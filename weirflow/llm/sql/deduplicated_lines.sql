-- Every pair of lines that share a word is compared. Ids are taken to be unique and not null.
WITH lines AS (
    SELECT
        row_number() OVER (ORDER BY doc_id, line_no) AS place, doc_id, line,
        list_distinct(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
), tokens AS (
    SELECT place, len(words) AS size, unnest(words) AS word FROM lines
), repeated AS (
    SELECT DISTINCT later.place
    FROM tokens AS later JOIN tokens AS earlier USING (word)
    WHERE earlier.place < later.place
        AND 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
    GROUP BY later.place, later.size, earlier.place, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
), rewritten AS (
    SELECT
        doc_id,
        string_agg(line, chr(10) ORDER BY lines.place) FILTER (repeated.place IS NULL) AS text,
        count(repeated.place) AS n_removed_lines
    FROM lines LEFT JOIN repeated ON lines.place = repeated.place
    GROUP BY doc_id
)
SELECT
    doc_id,
    if(documents.text IS NULL, NULL, coalesce(rewritten.text, '')) AS text,
    coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rewritten USING (doc_id)
