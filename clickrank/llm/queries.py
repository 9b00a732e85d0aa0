"""Predefined corpus queries over a directory of Parquet tables. Each takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    when,
)

from clickrank.llm.decontamination import with_leaks
from clickrank.llm.exact_search import top_k_inner_products, quantise
from clickrank.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    starter_labels,
)
from clickrank.llm.kernels.ordinal import OrdinalModel
from clickrank.llm.lexical_search import search_documents
from clickrank.llm.licenses import scan_licenses
from clickrank.llm.line_dedup import remove_repeated_lines
from clickrank.llm.mixing import Mix, cycling_weights, plan_mix
from clickrank.llm.near_duplicates import near_duplicate_groups
from clickrank.llm.neighbours import nearest_neighbours
from clickrank.llm.passage_dedup import remove_repeated_passages
from clickrank.llm.quality import fit_quality, grade_documents
from clickrank.llm.toxicity import fit_toxicity, score_toxicity

SOURCE_WEIGHTS = (1, 2, 3)
QUERY_EVERY = 20
EXACT_QUERY_EVERY = 50


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `pages` or `embeddings` table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel | None:
    """Fit a model on `labels` mapped to grades: 0 low quality, 1 well written but toxic, 2 good."""
    grade = when(col("quality") == 0, 0).when(
        col("quality") == 1, when(col("toxic") == 1, 1).otherwise(2)
    )
    ratings = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return fit_quality(
        read_table(spark, data_dir, "documents"), ratings.where(~_is_held_out())
    )


def standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix with the corpus's word count, weighting sources 1, 2, 3, 1, ... in name order."""
    return plan_mix(docs, cycling_weights(docs, SOURCE_WEIGHTS))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of grade 1 or higher, and `keep` flag."""
    graded_docs = grade_documents(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return graded_docs.select("doc_id", "expected_grade", "tail_probability", "keep")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and minimum edit distance."""
    tables = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return with_leaks(*tables).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_min("leaks.distance").alias("min_distance"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, and its source's target."""
    mix = standard_mix(read_table(spark, data_dir, "documents"))
    usage_counts = mix.placements.groupBy("doc_id").agg(count("*").alias("uses"))
    sampled_words = col("size") * coalesce("uses", lit(0))
    return mix.targets.join(usage_counts, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings; return per-document stats and a retained-text hash."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text, removing lines within edit distance 1 of an earlier line."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_lines").cast("long"),
        size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, by name or by standard notice text."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        col("n_named").alias("n_base"),
        "first_word",
        "last_word",
        array_join("named_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_extractor(starter_labels(pages)))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding the 20% holdout from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~_is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for every 20th vector id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where(col("vec_id") % QUERY_EVERY == 0), vectors)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 10 documents by BM25 score for each benchmark item."""
    tables = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return search_documents(*tables)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner products for every 50th vector id, quantising components to 1/256."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return top_k_inner_products(
        vectors.where(col("vec_id") % EXACT_QUERY_EVERY == 0), vectors
    )


def _is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout, whose labels are never trained on."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
