"""Reference implementations of some of the built-in queries, in plain DuckDB SQL.

They use none of the operators' algorithms, so they serve as an independent correctness check.
"""

EXACT_DUPLICATES = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

TOP_COLLOCATIONS = r"""
WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')),
                                    '[^\x20\x09]+') AS words
    FROM lowered
), places AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3 FROM pieces
), counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f
    FROM (SELECT lang, unnest([w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3]) AS phrase
          FROM places)
    WHERE phrase IS NOT NULL
    GROUP BY ALL
    HAVING f >= 10
), cuts AS MATERIALIZED (
    SELECT lang, phrase, f AS a, k,
           array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS tail
    FROM (SELECT *, unnest(range(1, len(words))) AS k
          FROM (SELECT *, string_split(phrase, ' ') AS words FROM counts))
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, heads.f AS l, tails.f AS r,
           (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN counts heads ON (heads.lang, heads.phrase) = (cuts.lang, head)
    JOIN counts tails ON (tails.lang, tails.phrase) = (cuts.lang, tail)
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
), contained AS (
    SELECT lang, unnest([head, tail]) AS phrase, a AS longer FROM cuts
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
WHERE NOT EXISTS (FROM contained c
                  WHERE c.lang = scored.lang AND c.phrase = scored.phrase
                    AND 100 * longer >= 50 * scored.a)
QUALIFY rank <= 2000
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter
    FROM orders JOIN unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
      ON NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), verdicts AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), fates AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') <> failed AS is_gone
    FROM (SELECT *, count(*) AS n FROM verdicts GROUP BY ALL)
    JOIN (SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM orders)
      ON length(filter_order) = 5
), steps AS (
    SELECT part, filter_order, step,
           sum(if(NOT fails AND NOT is_gone, n, 0))::BIGINT AS kept,
           sum(if(fails AND NOT is_gone, n, 0))::BIGINT AS removed,
           sum(if(fails AND is_gone, n, 0))::BIGINT AS redundant,
           sum(if(failed = filter_order[step], n, 0))::BIGINT AS unique_fails,
           sum(if(fails AND NOT is_gone AND quality = 1, n, 0))::BIGINT AS good_lost,
           sum(if(fails AND NOT is_gone AND toxic = 1, n, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY part, filter_order, step
)
SELECT *, sum(removed) OVER (PARTITION BY part, filter_order[step])::BIGINT AS shapley FROM steps
"""
