"""DuckDB reference queries for testing the corpus jobs that can be expressed in plain SQL."""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS spelled
    FROM places WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (SELECT * FROM windows QUALIFY count(spelled) OVER (PARTITION BY doc_id, spelled) > 1), range(3) steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT *, lower(regexp_replace(line, '[^\pL\pM]+', '', 'g')) AS letters
    FROM (SELECT doc_id, source, unnest(string_split(body, chr(10))) AS line FROM texts)
), judged AS (
    SELECT *, regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word,
           letters != '' AND count(DISTINCT doc_id) OVER (PARTITION BY source, letters) > 5 AS frequent
    FROM lines
), line_counts AS (
    SELECT doc_id, count(*) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines,
           count(*) FILTER (frequent) AS n_removed_lines,
           coalesce(sum(length(letters)) FILTER (frequent) / sum(length(letters)), 0) AS removed_share
    FROM judged GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND removed_share <= 0.5 AS kept, n_removed_lines, removed_share
FROM texts JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""
