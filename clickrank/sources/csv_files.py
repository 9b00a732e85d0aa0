"""Read and write the CSV files shared with other teams: users, items, sends and recommendations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    from_csv,
    inline,
    lit,
    lower,
    raise_error,
    when,
)

from clickrank.config import Limit
from clickrank.functions.csv_lines import parse_time
from clickrank.operators.log import SendLog
from clickrank.session import run_concurrently
from clickrank.sources.commits import Commit, CommitLog
from clickrank.sources.csv_records import has_odd_quotes, read_records

# UTF-8 with RFC 4180 quoting. Whitespace is preserved, and a null is an empty, unquoted field.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CORRUPT_RECORD_COLUMN = "damaged_record"
# Cap the output file size, because other tools cannot split files that contain multiline records.
RECORDS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class CsvLayout:
    """A CSV file's default name and its mapping from column names to header names."""

    file_name: str
    headings: dict[str, str]

    def write(self, rows: DataFrame, path: str) -> None:
        """Write a new directory of CSV files, each with a header row."""
        fields = [
            col(name).cast("string").alias(header)
            for name, header in self.headings.items()
        ]
        rows.select(*fields).write.options(
            **CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
        ).csv(path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file or directory as strings, failing on a header mismatch or corrupt record."""
        return self._records(spark, path, [], mode="FAILFAST").toDF(*self.headings)

    def read_leniently(self, spark: SparkSession, path: str) -> DataFrame:
        """Like `read`, but return a row of nulls for each corrupt record.

        A corrupt multiline record still fails, since an unclosed quote may hide any number of rows.
        """
        records = self._records(
            spark,
            path,
            [CORRUPT_RECORD_COLUMN],
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        )
        is_multiline = concat_ws("", *self.headings.values()).rlike("[\r\n].")
        quote_error = raise_error(f"{path} has a damaged record with an unclosed quote")
        fields = [
            when(col(CORRUPT_RECORD_COLUMN).isNull(), col(header))
            .when(is_multiline, quote_error)
            .alias(name)
            for name, header in self.headings.items()
        ]
        return records.select(*fields)

    def _records(
        self, spark: SparkSession, path: str, extra_columns: list[str], **options: str
    ) -> DataFrame:
        """Read CSV records, with results that do not depend on file size.

        A quoted line break produces a line with an odd number of quotes. Files with such a line are
        read with `read_records`, and the rest with Spark's CSV reader. If too many files have one to
        filter them by name, all files are read with `read_records`.
        """
        lines = spark.read.text(path)
        if not lines.inputFiles():
            raise FileNotFoundError(f"{path} holds no completely written CSV file")
        file_path = col("_metadata.file_path")
        max_files = Limit.NAMED_FILES.of(spark)
        multiline_files = (
            lines.where(has_odd_quotes(col("value")))
            .select(file_path)
            .distinct()
            .take(max_files + 1)
        )
        schema = ", ".join(
            f"{header} string" for header in [*self.headings.values(), *extra_columns]
        )
        options = CSV_OPTIONS | options
        if len(multiline_files) > max_files:
            return self._parsed(read_records(spark, path, lit(True)), schema, options)
        single_line_df = spark.read.options(**options).csv(
            path, schema, enforceSchema=False
        )
        if not multiline_files:
            return single_line_df
        is_multiline_file = file_path.isin([name for (name,) in multiline_files])
        multiline_df = self._parsed(
            read_records(spark, path, is_multiline_file), schema, options
        )
        return single_line_df.where(~is_multiline_file).union(multiline_df)

    def _parsed(
        self, records: DataFrame, schema: str, options: dict[str, str | bool]
    ) -> DataFrame:
        """Validate each file's header and parse the remaining non-blank records into columns."""
        fields = from_csv("record", schema, options)
        actual_header = array(
            *[lower(fields[header]) for header in self.headings.values()]
        )
        is_header = actual_header == lit(
            [header.lower() for header in self.headings.values()]
        )
        header_error = raise_error(concat("file_name", lit(" has another header")))
        has_content = col("record").rlike(r"[^\x00-\x20]")
        is_data = when(col("line_no") > 1, has_content).when(is_header, False)
        data_records = records.where(is_data.otherwise(header_error))
        # A generator is evaluated once per record, regardless of which fields are selected.
        return data_records.select(inline(array(fields)))


USERS_CSV = CsvLayout("users.csv", {"user_id": "USER_ID", "age_bucket": "AGE_BUCKET"})
ITEMS_CSV = CsvLayout(
    "items.csv",
    {"item_id": "ITEM_ID", "category": "CATEGORY", "price_bucket": "PRICE_BUCKET"},
)
SENDS_CSV = CsvLayout(
    "interactions.csv",
    {
        "user_id": "USER_ID",
        "item_id": "ITEM_ID",
        "clicked": "INTERACTION",
        "ts": "TIMESTAMP",
    },
)
RECOMMENDATIONS_CSV = CsvLayout(
    "recommendations.csv",
    {"user_id": "USER_ID", "recommended_items": "RECOMMENDED_ITEMS"},
)


def read_sends(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed send log. Unparseable values become null, for validation to reject later."""
    return SENDS_CSV.read_leniently(spark, path).withColumns(
        {
            "clicked": col("clicked").try_cast("int"),
            "ts": parse_time(col("ts"), allow_fraction=True),
        }
    )


def read_dimensions(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read `users.csv` and `items.csv`; each may be a file or a directory of files."""
    return (
        USERS_CSV.read(spark, f"{input_dir}/{USERS_CSV.file_name}"),
        ITEMS_CSV.read(spark, f"{input_dir}/{ITEMS_CSV.file_name}"),
    )


def read_send_log(spark: SparkSession, input_dir: str) -> SendLog:
    """Read `interactions.csv` together with the user and item dimension tables."""
    sends = read_sends(spark, f"{input_dir}/{SENDS_CSV.file_name}")
    return SendLog(sends, *read_dimensions(spark, input_dir))


def write_send_log(log: SendLog, output_dir: str) -> None:
    """Write the three files that `read_send_log` reads. Fails if any of them already exists."""
    run_concurrently(
        log.spark,
        lambda: SENDS_CSV.write(log.rows, f"{output_dir}/{SENDS_CSV.file_name}"),
        lambda: USERS_CSV.write(log.users, f"{output_dir}/{USERS_CSV.file_name}"),
        lambda: ITEMS_CSV.write(log.items, f"{output_dir}/{ITEMS_CSV.file_name}"),
    )


def write_export(
    packed_lists: DataFrame, output_dir: str, **extra_tables: DataFrame
) -> Commit:
    """Atomically replace the export with these recommendation lists and any `extra_tables`."""
    spark = packed_lists.sparkSession
    with CommitLog(spark, output_dir).commit(replace=True) as commit:
        run_concurrently(
            spark,
            lambda: RECOMMENDATIONS_CSV.write(
                packed_lists, commit.path(RECOMMENDATIONS_CSV.file_name)
            ),
            lambda: commit.write(extra_tables),
        )
    return commit


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read packed lists from a CSV file, a CSV directory, or an output directory's latest commit."""
    commits = CommitLog(spark, path).current()
    packed_lists = RECOMMENDATIONS_CSV.read(
        spark, commits[-1].path(RECOMMENDATIONS_CSV.file_name) if commits else path
    )
    # Every list has a user, so an empty first field is an empty-string ID rather than a null.
    return packed_lists.fillna("", "user_id")
