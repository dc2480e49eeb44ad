WITH split AS (
    SELECT is_item, id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true, item_id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents) t(is_item, id, text)
), words AS (
    SELECT is_item, id, len(words) AS size, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), phrases AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS phrase
    FROM words
), wanted AS (
    SELECT id, phrase FROM phrases WHERE is_item AND len(phrase) = least(size, 10)
), offered AS (
    SELECT id, place, width, phrase[:width] AS phrase
    FROM phrases, (SELECT DISTINCT len(phrase) AS width FROM wanted)
    WHERE NOT is_item
), hits AS (
    SELECT o.id, w.id::VARCHAR AS item, unnest(range(place, place + len(phrase))) AS place
    FROM offered o JOIN wanted w USING (phrase)
)
SELECT id AS doc_id, len(any_value(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(place) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
