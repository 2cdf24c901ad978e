"""DuckDB SQL reference implementations of the two near-duplicate queries, using all-pairs comparison."""

_COMPONENTS_SQL = """
reachable(id, other) AS (
    SELECT id, id FROM items UNION SELECT id, second FROM reachable JOIN links ON other = first
),
components AS (SELECT id, min(other) AS component_id FROM reachable GROUP BY id)"""

DOCUMENT_COMPONENTS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT id, unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))])
           AS shingle
    FROM split WHERE len(words) > 0
),
items AS (SELECT id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (id) GROUP BY id),
links AS (
    SELECT first, second
    FROM (
        SELECT a.id AS first, b.id AS second, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN items a ON a.id = first JOIN items b ON b.id = second
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
),
{_COMPONENTS_SQL}
SELECT id AS doc_id, n_shingles, component_id, id = component_id AS kept FROM items JOIN components USING (id)
"""

VECTOR_COMPONENTS_SQL = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM items WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS (
    SELECT a.id AS first, b.id AS second FROM usable a JOIN usable b USING (label)
    WHERE a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),
{_COMPONENTS_SQL}
SELECT id AS vec_id, count(second) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links ON id = first GROUP BY id, component_id
"""
