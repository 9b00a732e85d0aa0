-- Where each document names a license (DuckDB).
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), places AS (
    SELECT doc_id, place, CASE
        WHEN [word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w]
             = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
        WHEN word = 'apache' AND lead(word) OVER w = 'license' THEN 'apache'
        WHEN word = 'cc' AND lead(word) OVER w = 'by' THEN 'cc-by'
        WHEN word = 'mit' AND lead(word) OVER w = 'license' THEN 'mit' END AS label
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id
