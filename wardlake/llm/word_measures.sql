WITH docs AS ({{ llm/document_words }}),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS three_words
    FROM placed WINDOW later AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, place FROM windows WHERE three_words IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three_words) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS words_in_repeats
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeats) GROUP BY doc_id
),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM docs
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(words_in_repeats, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
