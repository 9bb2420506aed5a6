-- Ranked divergences of each language's sources, over a table ``documents``.
WITH texts AS (
    SELECT row_number() OVER () AS row_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           unnest(regexp_extract_all(coalesce(text, ''), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS word
    FROM documents
), words AS (
    SELECT row_id, lang, source, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM texts
), kept AS (
    SELECT lang, term FROM words GROUP BY lang, term HAVING count(DISTINCT row_id) >= 10
), uses AS (
    SELECT lang, source, term, count(*) AS uses FROM words JOIN kept USING (lang, term) GROUP BY ALL
), groups AS (
    SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents
), sizes AS (
    SELECT lang, count(*) AS terms FROM kept GROUP BY lang
), shares AS (
    SELECT g.lang, g.source, k.term, coalesce(u.uses, 0) AS uses,
           1 + 1000000000 * (coalesce(u.uses, 0) + 2)::HUGEINT
               // (sum(coalesce(u.uses, 0)) OVER (PARTITION BY g.lang, g.source) + 2 * s.terms)::HUGEINT AS share
    FROM groups g JOIN kept k USING (lang) JOIN sizes s USING (lang)
    LEFT JOIN uses u ON u.lang = g.lang AND u.source = g.source AND u.term = k.term
), lang_uses AS (
    SELECT lang, term, sum(uses) AS uses FROM uses GROUP BY lang, term
), lang_shares AS (
    SELECT lang, term, 1 + 1000000000 * (uses + 2)::HUGEINT
               // (sum(uses) OVER (PARTITION BY lang) + 2 * terms)::HUGEINT AS share
    FROM lang_uses JOIN sizes USING (lang)
), pairs AS (
    SELECT a.lang, a.source, b.source AS item, coalesce(sum((p.share - q.share) * (p.share - q.share) // (p.share + q.share)), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares p ON p.lang = a.lang AND p.source = a.source
    LEFT JOIN shares q ON q.lang = b.lang AND q.source = b.source AND q.term = p.term
    GROUP BY ALL
), terms AS (
    SELECT p.lang, p.source, p.term AS item, (p.share - q.share) * (p.share - q.share) // (p.share + q.share) AS value
    FROM shares p JOIN lang_shares q ON q.lang = p.lang AND q.term = p.term
    WHERE p.uses > 0 AND p.share > q.share
), ranked AS (
    SELECT lang, source, 'pair' AS part, item, value FROM pairs
    UNION ALL SELECT lang, source, 'term', item, value FROM terms
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM ranked
QUALIFY part = 'pair' OR rank <= 10
