"""Independent DuckDB SQL reference implementations of the deduplication queries.

Tests use these to compute expected results. Each query reads a ``documents`` view with unique ids.
"""

COMMON_LINE_REMOVAL = r"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    ),
    keyed AS (
        SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM lines
    ),
    judged AS (
        SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
        FROM keyed
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
               AS kept_sha256
    FROM judged
    GROUP BY doc_id
"""

EXACT_DUPLICATES = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_COMPONENTS = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^ \t-\r]+') AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([array_to_string(words[n:n + 3], ' ')
                                        FOR n IN range(1, greatest(len(words) - 2, 2))]) AS shingle
        FROM worded
        WHERE len(words) > 0
    ),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS MATERIALIZED (
        SELECT one.doc_id AS source, other.doc_id AS target
        FROM sized AS one JOIN sized AS other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
    ),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION
        SELECT doc_id, target FROM reach JOIN links ON source = reached
    )
    SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id,
           doc_id = component_id AS kept
    FROM reach LEFT JOIN sizes USING (doc_id)
    GROUP BY doc_id
"""
