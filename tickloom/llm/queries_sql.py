"""DuckDB reference implementations of the text jobs expressible in plain SQL, used by tests to verify results."""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
           unnest([md5(array_to_string(words[i:i + 49], ' ')) FOR i IN range(1, len(words) - 48)]) AS passage
    FROM split
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place, true AS is_removed
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
)
SELECT doc_id, count(word) AS n_words, count(is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

QUALITY_MEASURES = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM split
), repeated AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 3)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN (SELECT doc_id, count(*) AS covered FROM repeated GROUP BY doc_id) USING (doc_id)
"""

_NORMALIZED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP = f"""
WITH split AS (
    SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents
), item_windows AS (
    SELECT item_id, unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM (SELECT item_id, {_NORMALIZED_WORDS} AS words FROM benchmark) WHERE len(words) > 0
), windows AS (
    SELECT doc_id, generate_subscripts(words, 1) AS start,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) + 1)]) AS phrase
    FROM split, (SELECT DISTINCT len(phrase) AS size FROM item_windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + len(phrase))) AS place
    FROM windows JOIN item_windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
