"""Reference SQL queries that the tests use to verify the output of some corpus jobs.

The queries target DuckDB, expect the input tables as views, and favour readability over speed.
"""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id,
    max(doc_id) OVER same_text AS keep_id,
    count(*) OVER same_text AS group_size,
    doc_id = max(doc_id) OVER same_text AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own
    ) AS shingle
    FROM placed
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY row_number() OVER own <= greatest(n - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

LISTED_URL_VERDICTS = """
WITH rules (domain, prefix, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parsed AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parsed
LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

IMPORTANCE_SAMPLE = r"""
WITH texts AS (
    SELECT doc_id, text, false AS in_target FROM documents
    UNION ALL SELECT NULL, text, true FROM benchmark
), split AS (
    SELECT doc_id, in_target, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), pairs AS (
    SELECT doc_id, in_target, unnest(words) AS word, unnest(words[2:]) AS next_word FROM split
), features AS (
    SELECT doc_id, in_target, word AS feature FROM pairs
    UNION ALL
    SELECT doc_id, in_target, word || ' ' || next_word FROM pairs WHERE next_word IS NOT NULL
), spellings AS (
    SELECT DISTINCT feature, encode(feature)::BIT AS bits FROM features
), buckets AS (
    -- CRC-32, bit by bit and the lowest bit of each byte first.
    SELECT feature, xor(4294967295, list_reduce(
        list_transform(range(bit_length(bits)), lambda i: get_bit(bits, xor(i, 7)::INT)::BIGINT),
        lambda crc, next_bit: xor(crc >> 1, (xor(crc, next_bit) & 1) * 3988292384),
        4294967295
    )) % 10000 AS bucket
    FROM spellings
), counts AS (
    SELECT bucket, count_if(NOT in_target)::DOUBLE AS s, count_if(in_target)::DOUBLE AS t
    FROM features JOIN buckets USING (feature)
    GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))
    )) AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count(*) AS n_features, floor(sum(gain) / count(*))::BIGINT AS weight
    FROM features JOIN buckets USING (feature) JOIN gains USING (bucket)
    WHERE NOT in_target
    GROUP BY doc_id
), scores AS (
    SELECT doc_id, len(words) >= 20 AS competes,
        coalesce(n_features, 0) AS n_features,
        coalesce(weight, 0) AS weight,
        coalesce(weight, 0) + floor(-1000 * ln(-ln(
            (('0x' || sha256('7:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296
        )))::BIGINT AS score
    FROM split LEFT JOIN weights USING (doc_id)
    WHERE NOT in_target
), placed AS (
    SELECT *, row_number() OVER (ORDER BY competes DESC, score DESC, doc_id) AS place,
        25 * count_if(competes) OVER () // 100 AS n_drawn
    FROM scores
)
SELECT doc_id, n_features, weight, score, if(place <= n_drawn, place, NULL) AS rank FROM placed
"""
