"""DuckDB reference queries that the tests use to validate the output of selected corpus jobs."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

REPEATED_PASSAGES = f"""
WITH {_WORDS_CTE},
windows AS (
    SELECT doc_id, unnest([{{'start': start, 'passage': md5(array_to_string(words[start : start + 49], ' '))}}
                           FOR start IN range(1, len(words) - 48)], recursive := true)
    FROM words
),
repeats AS (SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeats),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
"""

QUALITY_MEASURES = rf"""
WITH {_WORDS_CTE},
windows AS (
    SELECT doc_id, unnest([{{'start': start, 'passage': words[start : start + 7]}}
                           FOR start IN range(1, len(words) - 6)], recursive := true)
    FROM words
),
repeats AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
repeated AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeats)
    GROUP BY doc_id
),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM words
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN repeated USING (doc_id)
"""
