"""DuckDB SQL over the input tables for the parts of the corpus queries that SQL can express."""

# Sizes and targets for the source mix. A source that exceeds its cap stays capped in all later iterations.
MIX_TARGETS = r"""
WITH RECURSIVE
sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
),
levels(level) AS (
    SELECT 0::DOUBLE
    UNION
    SELECT (sum(source_size) - sum(IF(weight * level > 3 * source_size, 3 * source_size, 0)))
           / sum(IF(weight * level > 3 * source_size, 0, weight))
    FROM sources, levels GROUP BY level
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
