"""Brute-force DuckDB reference queries used to test the corpus jobs."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

# Connected components of ``nodes (id)``. ``links (id, other)`` must list edges in both directions.
_COMPONENTS_CTE = """
reached (id, root) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT other, root FROM reached JOIN links USING (id) WHERE root < other
),
components AS (SELECT id, min(root) AS component_id FROM reached GROUP BY id)
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    FROM nodes
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x != 0]) > 0
),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.id != b.id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.9 END
),
{_COMPONENTS_CTE}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id) GROUP BY id, component_id
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id AS id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents
),
nodes AS (
    SELECT id, list_distinct([
        array_to_string(w[i + 1 : i + 3], ' ') FOR i IN range(greatest(len(w) - 2, sign(len(w))))
    ]) AS shingles
    FROM words
),
uses AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS (
    SELECT a.id, b.id AS other FROM uses a JOIN uses b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
{_COMPONENTS_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS w FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS w, least(len(w), 10) AS size FROM benchmark),
windows AS (
    SELECT item, size, unnest([w[i + 1 : i + size] FOR i IN range(len(w) - size + 1)]) AS run
    FROM items WHERE size > 0
),
runs AS (
    SELECT doc_id, unnest(range(len(w) - size + 1)) AS place,
        unnest([w[i + 1 : i + size] FOR i IN range(len(w) - size + 1)]) AS run
    FROM texts, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + size)) AS word
    FROM runs JOIN windows USING (run)
),
found AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

_QUANTIZED_CTE = """
grid AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
"""

TOP_INNER_PRODUCTS = f"""
WITH {_QUANTIZED_CTE},
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
    FROM grid q JOIN grid c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""

# One k-means iteration: assign vectors to ``centroids_<n>``, then compute the next centroids.
_K_MEANS_ROUND = """
assigned_{n} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM cells JOIN centroids_{n} USING (axis) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
),
centroids_{next} AS MATERIALIZED (
    SELECT cluster, axis, coalesce((total - (total % size + size) % size) // size, c)::BIGINT AS c
    FROM centroids_{n} LEFT JOIN (
        SELECT cluster, axis, sum(x) AS total, count(*) AS size
        FROM assigned_{n} JOIN cells USING (vec_id) GROUP BY ALL
    ) USING (cluster, axis)
)
"""

CENTROID_CLUSTERS = f"""
WITH {_QUANTIZED_CTE},
cells AS (SELECT vec_id, unnest(range(64)) AS axis, unnest(v) AS x FROM grid WHERE len(v) = 64),
seeds AS (
    SELECT vec_id, row_number() OVER (ORDER BY sha256('2:' || vec_id))::INT - 1 AS cluster
    FROM grid WHERE len(v) = 64 QUALIFY cluster < 40
),
centroids_0 AS (SELECT cluster, axis, x AS c FROM seeds JOIN cells USING (vec_id)),
{",".join(_K_MEANS_ROUND.format(n=n, next=n + 1) for n in range(6))}
SELECT vec_id, cluster, distance,
    sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia, centroid_sha256
FROM assigned_5 JOIN (
    SELECT cluster, sha256(string_agg(c, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids_5 GROUP BY cluster
) USING (cluster)
"""
