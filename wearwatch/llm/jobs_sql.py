"""Simple DuckDB SQL reference implementations of selected jobs. Suitable for small tables only."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

_COMPONENTS = """
reached(id, other) AS (SELECT id, id FROM items UNION SELECT id, b FROM reached JOIN links ON other = a),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM items WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x != 0]) > 0),
links AS (
    SELECT one.id AS a, other.id AS b FROM usable one JOIN usable other USING (label)
    WHERE one.id != other.id
        AND IF(len(one.vector) = len(other.vector), list_cosine_similarity(one.vector, other.vector), 0) >= 0.98),
{_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components"""

TEXT_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
items AS (
    SELECT id, IF(len(words) < 2, words, list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]))
        AS shingles
    FROM worded),
entries AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM items),
links AS (
    SELECT one.id AS a, other.id AS b FROM entries one JOIN entries other USING (shingle)
    GROUP BY one.id, other.id, one.size, other.size HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))),
{_COMPONENTS}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM components JOIN items USING (id)"""

SHARED_LINE_REPORT = rf"""
WITH split AS (
    SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)),
keyed AS (SELECT *, regexp_replace({_LOWERED}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM split),
judged AS (SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS goes FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY line_no) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

_TERM = rf"unnest(regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"

BENCHMARK_MATCHES = f"""
WITH counts AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERM} FROM documents) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY doc_id),
norms AS (SELECT doc_id, 50 + 50 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts GROUP BY term),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERM} FROM benchmark)
    JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id) GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50"""
