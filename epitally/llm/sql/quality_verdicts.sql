WITH docs AS (
    SELECT doc_id, source, text, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, list(word) OVER w AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(shingle) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, shingle) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM repeated, range(5) AS steps(step) GROUP BY doc_id
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
           trim(regexp_replace(regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'),
                               '[0-9]+', '0', 'g'), ' ') AS normal
    FROM (SELECT doc_id, source, hash(text) AS content, unnest(string_split(body, chr(10))) AS line,
                 generate_subscripts(string_split(body, chr(10)), 1) AS place
          FROM docs)
), counted AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normal) AS holders,
           count(DISTINCT content) OVER (PARTITION BY source) AS host_size,
           line_words > 0 AND greatest(
               count(DISTINCT content) OVER (PARTITION BY source, left(normal, 32)),
               count(DISTINCT content) OVER (PARTITION BY source, right(normal, 32))) > 5 AS shared
    FROM lines
), near_copies AS (
    SELECT source, content,
           list_sort((list(left(normal, 32) ORDER BY line_words DESC, place DESC)
                      FILTER (shared))[1:2]) AS kin
    FROM (SELECT DISTINCT source, content, place, normal, line_words, shared FROM counted)
    GROUP BY source, content
    HAVING coalesce(sum(line_words) FILTER (NOT shared), 0) <= 0.05 * sum(line_words)
), related AS (
    SELECT c.*, kin, count(DISTINCT n.content) OVER (PARTITION BY c.source, normal, kin) AS members
    FROM counted c
    LEFT JOIN near_copies n ON c.source IS NOT DISTINCT FROM n.source AND c.content = n.content
), judged AS (
    SELECT *, line_words > 0 AND holders > 5
              AND (length(normal) > 10 OR holders > 0.005 * host_size)
              AND (kin IS NULL OR 2 * max(members) OVER (PARTITION BY source, normal) <= holders)
              AS removed
    FROM related
), by_document AS (
    SELECT doc_id,
           count(*) FILTER (line_words > 0) - count(DISTINCT line) FILTER (line_words > 0)
               AS n_dup_lines,
           count(*) FILTER (removed) AS n_removed_lines,
           coalesce(sum(line_words) FILTER (removed), 0)::BIGINT AS n_removed_words
    FROM judged GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed
           AND (n_removed_lines = 0 OR n_words - n_removed_words >= greatest(10, 0.25 * n_words))
           AS kept,
       n_removed_lines, n_removed_words
FROM docs JOIN by_document USING (doc_id) LEFT JOIN repeats USING (doc_id)
