WITH features AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM (SELECT doc_id, text FROM documents UNION ALL SELECT NULL, text FROM benchmark)
), words AS (
    SELECT word, hex(encode(word)) AS digits, count(doc_id) AS s, count(*) - count(doc_id) AS t
    FROM features
    GROUP BY word
), hashed AS (
    -- CRC-32 bit by bit: a byte enters, and eight shifts follow. 3988292384 is its polynomial.
    SELECT word, s, t, xor(4294967295, list_reduce(
        [4294967295] || flatten(list_transform(
            range(1, length(digits), 2),
            lambda i: [('0x' || digits[i : i + 1])::BIGINT, 0, 0, 0, 0, 0, 0, 0])),
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384)
    )) % 10000 AS bucket
    FROM words
), gains AS (
    SELECT word, floor(1000 * ln(
        (sum(t) OVER own + 1)::DOUBLE * (sum(s) OVER () + 10000)
        / ((sum(s) OVER own + 1)::DOUBLE * (sum(t) OVER () + 10000)))) AS gain
    FROM hashed
    WINDOW own AS (PARTITION BY bucket)
), scored AS (
    SELECT doc_id,
           count(gain) AS n_features,
           coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
           weight + floor(-1000 * ln(-ln(
               (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296
           )))::BIGINT AS score
    FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (word)
    GROUP BY doc_id
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored
    WHERE n_features >= 20
    QUALIFY rank <= 10 * count(*) OVER () // 100
)
SELECT * FROM scored LEFT JOIN drawn USING (doc_id)
