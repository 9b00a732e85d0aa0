"""Remove exact and near-duplicate lines by edit distance. Spark SQL only.

Two lines within `k` edits can be made equal by deleting at most `k` characters from each. Deletion
variants are hashed into join keys, candidate pairs are verified, and the earliest line is kept.

Generating every single-character deletion is quadratic in line length. For one edit, candidates are
therefore pruned by deleting whole blocks first: two lines can differ by an edit inside a block only
if they are equal without it. Only blocks that pass are subdivided, finally into characters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    exists,
    explode,
    first,
    floor,
    get,
    inline,
    left,
    levenshtein,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from clickrank.llm.frames import (
    digest,
    integers,
    prefilter_by_ids,
    temp_column_name,
    store,
    store_and_release_intermediates,
    deduplicate_documents,
    integer_divide,
    with_fields,
)
from clickrank.operators.joins import lookup

# A line's initial blocks, as (extra length over the other line in the pair, half to delete).
HALVES = ((0, 0), (0, 1), (1, 0), (1, 1))


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 1
) -> DataFrame:
    """Remove duplicate lines from `text`, and add `n_lines` and `removed_lines` (0-based indices).

    Lines are split on line feeds and ordered by doc_id, then line number. A line is removed if any
    earlier input line, removed or not, is within Levenshtein distance `max_edits` of it. Blank
    lines and lines shorter than `min_chars` are always kept and never matched against. A null text
    stays null and has no lines.

    Lines may be of any length. With more than one edit, though, a line of `n` characters has about
    `n ** max_edits` variants, which is practical only for corpora of short lines.
    """
    result_col = temp_column_name()
    return with_fields(
        _with_deduplicated_lines(docs, result_col, max_edits, min_chars),
        col(result_col),
    ).drop(result_col)


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 1
) -> DataFrame:
    """Like `remove_repeated_lines`, but add no columns and drop documents that become blank."""
    result_col = temp_column_name()
    text = col(result_col)["text"]
    is_unchanged = size(col(result_col)["removed_lines"]) == 0
    cleaned = _with_deduplicated_lines(docs, result_col, max_edits, min_chars)
    return (
        cleaned.where(is_unchanged | ~_is_blank(text))
        .withColumn("text", text)
        .drop(result_col)
    )


def _with_deduplicated_lines(
    docs: DataFrame, result_col: str, max_edits: int, min_chars: int
) -> DataFrame:
    """Add a struct column `result_col` with the fields text, n_lines and removed_lines."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    docs, lines_col = deduplicate_documents(docs), temp_column_name()

    def find_lines_to_remove() -> DataFrame:
        duplicates = _repeated_lines(
            docs.select("doc_id", "text"), max_edits, min_chars
        )
        line_numbers = sort_array(collect_set("place.line_no"))
        return duplicates.groupBy("place.doc_id").agg(line_numbers.alias(result_col))

    removals_by_doc = store_and_release_intermediates(
        find_lines_to_remove, "removed-lines"
    )
    retained_indices = array_except(integers(0, array_size(lines_col)), result_col)
    cleaned_text = array_join(
        transform(retained_indices, lambda i: get(lines_col, i)), "\n"
    )
    result = struct(
        when(col(result_col).isNull(), col("text"))
        .otherwise(cleaned_text)
        .alias("text"),
        coalesce(array_size(lines_col), lit(0)).alias("n_lines"),
        coalesce(result_col, array()).alias("removed_lines"),
    )
    # Explode a one-element array so the optimizer does not re-split the text for each line.
    split_lines = explode(array(split("text", "\n")))
    # Sort-merge join: line numbers grow with the corpus and are far larger in memory than stored.
    joined = docs.join(removals_by_doc.hint("merge"), "doc_id", "left")
    return (
        joined.withColumn(lines_col, split_lines)
        .withColumn(result_col, result)
        .drop(lines_col)
    )


def _is_blank(text: Column) -> Column:
    return ~text.rlike(r"\S")


def _repeated_lines(texts: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return the `place` (doc_id, line_no) of every line to remove, possibly more than once."""
    line = col("line")
    lines = (
        texts.select("doc_id", posexplode(split("text", "\n")).alias("line_no", "line"))
        .where(~_is_blank(line) & (F.length(line) >= min_chars))
        .select(struct("doc_id", "line_no").alias("place"), "line")
    )
    half_keys = [
        _without_block(lit(0), line, lit(n), lit(h), lit(2))[0] for n, h in HALVES
    ]
    summary = {0: lit(0), 1: array(*half_keys)}.get(max_edits, line)
    occurrences = store(
        lines.select("place", digest(line).alias("id"), summary.alias("summary")),
        "lines",
    )
    distinct_lines = store(
        occurrences.groupBy("id").agg(
            F.min("place").alias("place"),
            count("*").alias("copies"),
            first("summary").alias("summary"),
        ),
        "distinct-lines",
    )
    first_occurrences = distinct_lines.where(col("copies") > 1).select(
        "id", col("place").alias("original")
    )
    exact_duplicates = lookup(
        occurrences.select("id", "place"), first_occurrences, ["id"], "inner"
    )
    exact_duplicates = exact_duplicates.where(col("place") != col("original")).select(
        "place"
    )
    if max_edits == 0:
        return exact_duplicates
    if max_edits == 1:
        blocks = _candidate_blocks(texts, distinct_lines)
    else:
        blocks = distinct_lines.select(
            "place", lit(0).alias("key"), col("summary").alias("block")
        )
    return exact_duplicates.unionByName(_near_duplicate_lines(blocks, max_edits))


def _without_block(
    key: Column,
    text: Column,
    length_diff: Column,
    block_index: Column,
    n_blocks: Column,
) -> tuple[Column, Column]:
    """Return a hash of the text with one block deleted, and the deleted block.

    Block boundaries are based on the shorter line of a pair. The longer line's extra character
    (`length_diff`) goes in the deleted block, so both lines keep the same prefix and suffix.
    """
    length = F.length(text).cast("long") - length_diff
    start = integer_divide(length * block_index, n_blocks).cast("int")
    stop = (
        integer_divide(length * (block_index + 1), n_blocks).cast("int") + length_diff
    )
    remainder_hash = xxhash64(
        key, length, block_index, left(text, start), substr(text, stop + 1)
    )
    return remainder_hash.alias("key"), substr(text, start + 1, stop - start).alias(
        "block"
    )


def _candidate_blocks(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return short blocks as (place, key, block); lines sharing a key match outside the block."""
    half_keys = distinct_lines.select(
        "place", posexplode("summary").alias("slot", "key")
    )
    half_keys = half_keys.withColumns(
        {"surplus": shiftright("slot", 1), "half": col("slot").bitwiseAND(1)}
    )
    candidates = store(
        _filter_shared_keys(half_keys.drop("slot"))
        .groupBy("place.doc_id")
        .agg(collect_list(struct("place", "surplus", "half")).alias("wanted")),
        "suspect-lines",
    )
    line = get("lines", col("place.line_no"))
    length_diff = col("surplus")
    blocks = (
        prefilter_by_ids(texts, candidates)
        .join(candidates, "doc_id")
        .withColumn("lines", split("text", "\n"))
        .select("lines", inline("wanted"))
        .select(
            "place",
            "surplus",
            *_without_block(lit(0), line, length_diff, col("half"), lit(2))
        )
    )
    # Two more splits reduce a block of n characters to the cube root of n.
    for exponent in (1 / 3, 1 / 2):
        n_blocks = (floor(F.pow(F.length("block") - length_diff, exponent)) + 1).cast(
            "int"
        )
        sub_block_cols = _without_block(
            col("key"), col("block"), length_diff, col("n"), col("n_blocks")
        )
        blocks = (
            blocks.withColumn("n_blocks", n_blocks)
            .withColumn("n", explode(integers(0, col("n_blocks"))))
            .select("place", "surplus", *sub_block_cols)
        )
        blocks = _filter_shared_keys(store(blocks, "line-blocks"))
    return blocks.drop("surplus")


def _filter_shared_keys(blocks: DataFrame) -> DataFrame:
    """Keep rows whose key is shared by multiple lines, at least one of them with `surplus` 0."""
    shared_keys = (
        blocks.groupBy("key")
        .agg(((count("*") > 1) & (F.min("surplus") == 0)).alias("shared"))
        .where("shared")
    )
    return lookup(
        blocks, store(shared_keys.select("key"), "shared-keys"), ["key"], "left_semi"
    )


def _near_duplicate_lines(blocks: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each block within `max_edits` of an earlier block with the same key."""
    variant, pos = col("variant"), col("at")
    variants = blocks.withColumns({"variant": col("block"), "deleted": array(lit(0))})
    for _ in range(max_edits):
        # Delete from left to right. Position 0 is a no-op, allowed only before the first deletion.
        next_variant = concat(left(variant, pos - 1), substr(variant, pos + 1))
        delete_positions = integers(element_at("deleted", -1), F.length(variant) + 1)
        variants = variants.withColumn("at", explode(delete_positions)).withColumns(
            {"variant": next_variant, "deleted": array_append("deleted", pos)}
        )
    keys = [xxhash64("key", variant).alias("key"), xxhash64("deleted").alias("deleted")]
    variants = store(variants.select(*keys, "place", "block"), "variants")

    # Lines that produce a variant by deleting the same positions are equivalent candidates.
    # Keeping only the earliest bounds the candidates per key by block length, not corpus size.
    earliest = variants.groupBy("key", "deleted").agg(
        F.min(struct("place", "block")).alias("line")
    )
    candidates = store(
        earliest.groupBy("key").agg(collect_list("line").alias("partners")), "partners"
    )
    is_near_duplicate = exists(
        "partners",
        lambda other: (other["place"] < col("place"))
        & (levenshtein(other["block"], col("block"), max_edits) >= 0),
    )
    return (
        lookup(variants, candidates, ["key"], "inner")
        .where(is_near_duplicate)
        .select("place")
    )
