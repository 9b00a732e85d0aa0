-- Each document's size, and its source's size and target, in the standard mix (DuckDB).
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), levels AS (
    -- The words per unit of weight if all sources that fill up sooner are full.
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER sooner - source_size))
           / (sum(weight) OVER () - (sum(weight) OVER sooner - weight)) AS level
    FROM sources
    WINDOW sooner AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
