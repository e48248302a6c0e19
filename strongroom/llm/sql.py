"""Straightforward DuckDB reference implementations of the text queries."""

REPEATED_PASSAGES_SQL = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes FROM documents),
windows AS (
    SELECT doc_id, unnest(range(n_bytes - 199)) AS start,
           unnest(list_transform(range(n_bytes - 199), lambda i: md5_number(bytes[i + 1:i + 200]))) AS content
    FROM texts
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1),
edges AS (
    SELECT doc_id, start,
           coalesce(start - lag(start) OVER along > 200, true) AS opens,
           coalesce(lead(start) OVER along - start > 200, true) AS closes
    FROM repeated WINDOW along AS (PARTITION BY doc_id ORDER BY start)
),
runs AS (
    SELECT doc_id, list(start ORDER BY start) FILTER (opens) AS starts,
           list(start + 200 ORDER BY start) FILTER (closes) AS ends
    FROM edges GROUP BY doc_id
),
cut AS (
    SELECT doc_id, n_bytes, coalesce(len(starts), 0) AS n_spans,
           list_zip([0] || coalesce(ends, []), coalesce(starts, []) || [n_bytes]) AS gaps,
           unhex(array_to_string(list_transform(gaps, lambda gap: hex(bytes[gap[1] + 1:gap[2]])), '')) AS kept
    FROM texts LEFT JOIN runs USING (doc_id)
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans, sha256(kept) AS kept_sha256 FROM cut
"""
