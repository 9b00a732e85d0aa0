"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate and mix.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. All stages but the last preserve their input columns. Empty input produces empty
output, and each operator documents how it handles nulls and duplicates.
Unless the Arrow batch size is already configured, the stages lower it for the rest of the session.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clickrank.llm.decontamination import drop_contaminated, with_long_lines
from clickrank.llm.frames import store
from clickrank.llm.line_dedup import drop_repeated_lines
from clickrank.llm.mixing import mixed_documents
from clickrank.llm.near_duplicates import drop_near_duplicates
from clickrank.llm.quality import drop_low_quality
from clickrank.llm.queries import quality_model, read_table, standard_mix
from clickrank.llm.remnants import (
    drop_formerly_contaminated,
    deduplicate_by_family,
    former_families,
)
from clickrank.session import build_session
from clickrank.sources.scratch import RollingCheckpoint

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are more than 50% likely to be low quality."""
    _use_small_batches(spark)
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left blank."""
    docs = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster found before or after line dedup."""
    _use_small_batches(spark)
    original_clusters = former_families(docs, read_table(spark, sf_dir, "documents"))
    return deduplicate_by_family(drop_near_duplicates(docs), original_clusters)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that had a benchmark item before line dedup or retain a long line from one."""
    _use_small_batches(spark)
    original_docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    docs = drop_formerly_contaminated(docs, original_docs, benchmark)
    return drop_contaminated(docs, with_long_lines(benchmark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with its epoch, shard and position."""
    return mixed_documents(standard_mix(docs))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each intermediate result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for name, stage in STAGES[:-1]:
        with checkpoint.next():
            docs = store(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline and write the mix as Parquet, in shard order."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


def _use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless it is already configured.

    Text batches use off-heap memory in both the JVM and Python, and that memory is retained.
    The setting is not restored because stages are lazy and only run when the caller writes them.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "2MB")


if __name__ == "__main__":
    main()
