"""DuckDB reference queries that the tests compare job output with, where plain SQL can express it."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER best_first::INTEGER AS rank, vec_id, score
FROM scores
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""

# Covers all output except the result of the learned rules.
TEXT_STATISTICS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER five AS run
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows
    WHERE len(run) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeats
    FROM repeated, range(5) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

# Covers all output except the sampled words. Uses water-filling: sources saturate in order of
# cap / weight. Capping the first few and splitting the remainder by weight gives a candidate level,
# and the highest candidate is the solution.
MIX_TARGETS = r"""
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
), levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER filled - source_size))
           / (sum(weight) OVER () - sum(weight) OVER filled + weight) AS level
    FROM sources
    WINDOW filled AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
       least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""
