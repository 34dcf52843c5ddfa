"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from tillwatch.llm.texts import STOP_WORDS

QUALITY_RULE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT place, start, concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along) AS phrase
    FROM (SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM parts)
    WINDOW along AS (PARTITION BY place ORDER BY start)
    QUALIFY lead(word, 2) OVER along IS NOT NULL
), repeats AS (
    SELECT place, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT place, unnest([start, start + 1, start + 2]) AS covered
          FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY place, phrase) > 1))
    GROUP BY place
), counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len([word FOR word IN words IF list_contains($stop_words, word)]) AS n_stop_words,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipsis_lines
    FROM parts LEFT JOIN repeats USING (place)
), judged AS (
    SELECT *, [rule FOR rule IN [
        CASE WHEN n_words < 50 THEN 'n_words' END,
        CASE WHEN word_chars / greatest(n_words, 1) NOT BETWEEN 3 AND 12 THEN 'mean_word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols_per_word' END,
        CASE WHEN 10 * n_capitals > 4 * word_chars THEN 'capital_share' END,
        CASE WHEN 50 * n_stop_words < greatest(n_words, 1) THEN 'stop_word_share' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repeat_word_share' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'dup_line_share' END,
        CASE WHEN 10 * n_bullet_lines > 9 * n_lines THEN 'bullet_line_share' END,
        CASE WHEN 10 * n_ellipsis_lines > 3 * n_lines THEN 'ellipsis_line_share' END
    ] IF rule IS NOT NULL] AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, len(failed_rules) = 0 AS kept, failed_rules
FROM judged
""".replace("$stop_words", str(list(STOP_WORDS)))

SHINGLE_CLASSES_SQL = r"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id,
           CASE WHEN len(words) = 0 THEN [] ELSE list_distinct(
               [array_to_string(words[start:start + 3], ' ') FOR start IN range(1, greatest(len(words) - 2, 2))]
           ) END AS shingles
    FROM (SELECT doc_id, regexp_extract_all(
              translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x20\x09-\x0D]+') AS words
          FROM documents)
), entries AS (
    SELECT place, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.place, b.place AS partner
    FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.place != b.place
    GROUP BY a.place, b.place, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach AS (
    SELECT place, doc_id AS reached FROM sets
    UNION
    SELECT partner, reached FROM reach JOIN links USING (place)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links, doc_id = component_id AS kept
FROM sets
JOIN (SELECT place, min(reached) AS component_id FROM reach GROUP BY place) USING (place)
LEFT JOIN (SELECT place, count(*) AS n_links FROM links GROUP BY place) USING (place)
"""

URL_VERDICTS_SQL = r"""
WITH parsed AS (
    SELECT row_number() OVER () AS place, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules (decision, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(decision, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(rule) DESC) = 1
"""
