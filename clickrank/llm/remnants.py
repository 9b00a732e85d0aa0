"""Propagate near-duplicate and contamination results from originals to line-deduplicated documents.

Line deduplication removes exactly what later stages match on: lines that a near duplicate shares
with its source, and benchmark items that also appear in an earlier document. The remaining text
(the remnant) would pass those checks, so these stages also check the original text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    explode,
    size,
    split,
    transform,
    xxhash64,
)

from clickrank.llm.decontamination import with_leaks
from clickrank.llm.frames import prefilter_by_ids, store
from clickrank.llm.near_duplicates import find_near_duplicates
from clickrank.operators.joins import lookup


def find_remnants(docs: DataFrame, originals: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter `ids` to documents whose lines in `docs` are a subset of their lines in `originals`.

    A matching id alone does not make a document a remnant. Documents with null text are excluded.
    """

    def hash_lines(df: DataFrame, output_col: str) -> DataFrame:
        line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line)).alias(
            output_col
        )
        return prefilter_by_ids(df.select("doc_id", "text"), ids).select(
            "doc_id", line_hashes
        )

    joined = hash_lines(docs, "left").join(hash_lines(originals, "whole"), "doc_id")
    remnants = joined.where(size(array_except("left", "whole")) == 0)
    return ids.join(remnants, "doc_id", "left_semi")


def former_families(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return (doc_id, component_id) for remnants whose originals had a near duplicate."""
    duplicates = find_near_duplicates(originals)
    member_id = explode(array("doc_id", "component_id")).alias("doc_id")
    cluster_members = store(
        duplicates.select(member_id, "component_id").distinct(), "families"
    )
    return store(find_remnants(docs, originals, cluster_members), "former-families")


def deduplicate_by_family(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Deduplicate `docs`, keeping the smallest id per cluster and all unclustered documents."""
    members = clusters.join(docs.select("doc_id"), "doc_id", "left_semi")
    members = store(members, "present")
    min_ids = members.groupBy("component_id").agg(F.min("doc_id").alias("first"))
    duplicates = lookup(members, min_ids, ["component_id"], "inner").where(
        "doc_id != first"
    )
    return docs.join(
        store(duplicates.select("doc_id"), "former-copies"), "doc_id", "left_anti"
    )


def drop_formerly_contaminated(
    docs: DataFrame, originals: DataFrame, benchmark: DataFrame
) -> DataFrame:
    """Filter out remnants whose original text contains a benchmark item."""
    contaminated = with_leaks(originals.select("doc_id", "text"), benchmark).where(
        size("leaks") > 0
    )
    remnant_ids = find_remnants(
        docs, originals, store(contaminated.select("doc_id"), "leaking")
    )
    return docs.join(store(remnant_ids, "former-leaks"), "doc_id", "left_anti")
