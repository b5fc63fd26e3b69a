"""DuckDB queries for the parts of the corpus jobs' output that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

BASE_QUALITY_COUNTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents),
triples AS (
    SELECT doc_id, at_word, [word, lead(word) OVER along, lead(word, 2) OVER along] AS triple
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS at_word FROM split)
    WINDOW along AS (PARTITION BY doc_id ORDER BY at_word)),
repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, at_word + unnest([0, 1, 2]) AS covered
          FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""

MIXING_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, 1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 AS w
    FROM sized GROUP BY source),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER used_up, 0))
           / (sum(w) OVER () - coalesce(sum(w) OVER used_up, 0)) AS level
    FROM sources WINDOW used_up AS (ORDER BY source_size / w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT doc_id, size, source_size, least(w * (SELECT max(level) FROM levels), 3 * source_size)::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
