WITH texts AS (
    SELECT is_item, id, coalesce(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), onward AS (
    SELECT is_item, id, n_words, place,
           list(word) OVER (PARTITION BY is_item, id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM texts)
), windows AS (
    SELECT id AS item_id, words FROM onward WHERE is_item AND len(words) = least(n_words, 10)
), stretches AS (
    SELECT id AS doc_id, place, words[1:width] AS words
    FROM onward JOIN (SELECT DISTINCT len(words) AS width FROM windows) ON width <= len(words)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + len(words))) AS hit
          FROM stretches JOIN windows USING (words))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
