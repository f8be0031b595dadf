"""What two of the queries return, in plain SQL for DuckDB. The tests compare them with it."""

_LOWERCASE_DOCS_SQL = """
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
"""

EXACT_DUPLICATE_GROUPS_SQL = f"""
WITH lowered AS ({_LOWERCASE_DOCS_SQL})
SELECT
    doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept,
    sha256(text) AS text_sha256
FROM lowered
WINDOW copies AS (PARTITION BY text)
"""

NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE lowered AS ({_LOWERCASE_DOCS_SQL}),
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
sets AS (
    SELECT doc_id, if(len(words) = 0, [], list_distinct([
        array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ])) AS shingles
    FROM split
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON reachable.other = links.doc_id
)
SELECT
    doc_id,
    len(shingles) AS n_shingles,
    min(other) AS component_id,
    doc_id = min(other) AS kept
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""
