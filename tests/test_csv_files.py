"""CSV I/O and raw log line parsing. All test data, including malformed input, is synthetic."""

import csv
import random
from datetime import datetime
from pathlib import Path

import pytest

from clickrank import schemas
from clickrank.config import Limit
from clickrank.operators.lines import parse_lines
from clickrank.operators.log import SendLog
from clickrank.sources.csv_files import (
    ITEMS_CSV,
    RECOMMENDATIONS_CSV,
    USERS_CSV,
    read_send_log,
    read_export,
    read_sends,
    write_send_log,
    write_export,
)
from clickrank.sources.log_files import read_log_lines
from tests.comparison import assert_rows
from tests.datasets import HEADER, make_dataframe

TIME_STRING = "2025-03-09 02:30:00"
PARSED_TIME = datetime(2025, 3, 9, 2, 30)


def write_file(directory: Path, text: str, name: str = "input.csv") -> str:
    (directory / name).write_bytes(text.encode())
    return str(directory / name)


def test_round_trip_preserves_values_exactly(spark, tmp_path):
    values = [
        "007",
        "1e3",
        " a ",
        "a,b",
        'a"b',
        '"',
        '""',
        "a\\",
        '\\"',
        "#x",
        "é文",
        "\t",
    ]
    values += ["null", "a\nb", "a\r\nb", "a\rb", "ITEM_ID", "x" * 5000, None]
    rows = [(value, value, value) for value in values]
    ITEMS_CSV.write(
        make_dataframe(spark, schemas.ITEMS_SCHEMA, rows), f"{tmp_path}/items"
    )
    assert_rows(ITEMS_CSV.read(spark, f"{tmp_path}/items"), rows)


@pytest.mark.parametrize("label", ["18-24", "18\n24"], ids=["split", "whole"])
def test_reads_file_with_bom_and_crlf_line_endings(spark, tmp_path, label):
    path = write_file(
        tmp_path, f'\ufeffUSER_ID,AGE_BUCKET\r\n007,"{label}"\r\n8,""\r\n9,\r\n'
    )
    users_df = USERS_CSV.read(spark, path)
    assert_rows(users_df, [("007", label), ("8", None), ("9", None)])


@pytest.mark.parametrize("task_bytes", [100, 1 << 20])
def test_preserves_quoted_newlines_at_any_partition_size(
    spark, tmp_path, override, task_bytes
):
    override("spark.sql.files.maxPartitionBytes", task_bytes)
    values = {
        "feed": "a\nb,c d",
        "return": "a\rb",
        "both": "a\r\n\r\nb",
        "plain 100%": "a,b",
    }
    for name, value in values.items():
        lines = [
            "USER_ID,RECOMMENDED_ITEMS",
            *[f'{name}{n},"{value}"' for n in range(30)],
        ]
        write_file(tmp_path, "\n".join(lines), f"{name} é.csv")
    recs_df = RECOMMENDATIONS_CSV.read(spark, str(tmp_path))
    assert_rows(
        recs_df,
        [(f"{name}{n}", value) for name, value in values.items() for n in range(30)],
    )
    # Without file splitting, there is one partition per file plus one for multiline records.
    assert (recs_df.rdd.getNumPartitions() > len(values) + 1) == (task_bytes == 100)


@pytest.mark.parametrize("named_files", [0, 5])
def test_multiline_records_round_trip(spark, tmp_path, override, named_files):
    override("spark.sql.files.maxPartitionBytes", 2000)
    override(Limit.NAMED_FILES, named_files)
    rng, rows = random.Random(0), []
    for name, characters in (
        ("broken", '\n\n\r"",, aé'),
        ("plain", '", a'),
        ("feeds", '\n"'),
    ):
        values = [
            "".join(rng.choices(characters, k=rng.randint(1, 5))) for _ in range(900)
        ]
        file_rows = list(zip(values[::3], values[1::3], values[2::3]))
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([ITEMS_CSV.headings.values(), *file_rows])
        rows += file_rows
    assert_rows(ITEMS_CSV.read(spark, str(tmp_path)), rows)


def test_multiline_file_with_unescaped_quotes_is_read_in_parallel(
    spark, tmp_path, override
):
    override("spark.sql.files.maxPartitionBytes", 1000)
    rows = [(f"{n:04}", ['5" wide', "a\n\nb", "plain"][n % 3]) for n in range(400)]
    lines = [
        f'{user},"{age}"' if "\n" in age else f"{user},{age}" for user, age in rows
    ]
    users_df = USERS_CSV.read(
        spark, write_file(tmp_path, "\n\n".join(["USER_ID,AGE_BUCKET", *lines]))
    )
    assert users_df.selectExpr("spark_partition_id()").distinct().count() > 4
    assert_rows(users_df, rows)


def test_multiline_files_are_validated(spark, tmp_path, override):
    send = f'"u\n\n1",i,1,{TIME_STRING}'
    malformed_path = write_file(
        tmp_path, f'{HEADER}\n{send}\nu,i\nu,"i,1,{TIME_STRING}'
    )
    null_row = (None,) * 4
    assert_rows(
        read_sends(spark, malformed_path),
        [("u\n\n1", "i", 1, PARSED_TIME), null_row, null_row],
    )
    with pytest.raises(Exception, match="another header"):
        USERS_CSV.read(
            spark, write_file(tmp_path, 'USER_ID,AGE\n"7\n",a', "other.csv")
        ).collect()
    with pytest.raises(Exception, match="MALFORMED"):
        USERS_CSV.read(
            spark, write_file(tmp_path, 'USER_ID,AGE_BUCKET\n"7\n"', "cut.csv")
        ).collect()
    override(Limit.RECORD_LINES, 2)
    with pytest.raises(Exception, match=Limit.RECORD_LINES.key):
        read_sends(spark, malformed_path).collect()


def test_send_with_newlines_in_ids_is_valid_after_round_trip(spark, tmp_path):
    sends = [("u\n1", "i\r1", 1, PARSED_TIME)]
    users_df = make_dataframe(spark, schemas.USERS_SCHEMA, [("u\n1", None)])
    items_df = make_dataframe(spark, schemas.ITEMS_SCHEMA, [("i\r1", None, None)])
    write_send_log(
        SendLog(make_dataframe(spark, schemas.SENDS_SCHEMA, sends), users_df, items_df),
        str(tmp_path),
    )
    assert_rows(read_send_log(spark, str(tmp_path)).valid(), sends)


def test_unclosed_quote_raises_instead_of_dropping_sends(spark, tmp_path):
    path = write_file(
        tmp_path, "\n".join([HEADER, f'u,"i,1,{TIME_STRING}', f"u,i,1,{TIME_STRING}"])
    )
    with pytest.raises(Exception, match="unclosed quote"):
        read_sends(spark, path).collect()


def test_large_file_is_read_in_parallel(spark, tmp_path, override):
    override("spark.sql.files.maxPartitionBytes", 1000)
    rows = [(f"{n:04}", "18-24") for n in range(500)]
    text = "\n".join(map(",".join, [("USER_ID", "AGE_BUCKET"), *rows]))
    users_df = USERS_CSV.read(spark, write_file(tmp_path, text))
    assert users_df.rdd.getNumPartitions() > 1
    assert_rows(users_df, rows)


@pytest.mark.parametrize(
    "text", ["AGE_BUCKET,USER_ID\n18-24,7\n", "USER_ID,AGE\n7,18-24\n"]
)
def test_users_csv_rejects_mismatched_header(spark, tmp_path, text):
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        USERS_CSV.read(spark, write_file(tmp_path, text)).collect()


def test_read_sends_rejects_mismatched_header(spark, tmp_path):
    path = write_file(
        tmp_path, f"ITEM_ID,USER_ID,INTERACTION,TIMESTAMP\ni,u,1,{TIME_STRING}\n"
    )
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_sends(spark, path).collect()


def test_malformed_sends_are_kept_with_null_fields(spark, tmp_path):
    lines = [
        HEADER,
        f"007,1e3,1,{TIME_STRING}",
        f"u,i,yes,{TIME_STRING}.25",
        "u,i,0,2025-03",
        f"u,i,1,{TIME_STRING},x",
    ]
    assert_rows(
        read_sends(spark, write_file(tmp_path, "\n".join(lines))),
        [
            ("007", "1e3", 1, PARSED_TIME),
            ("u", "i", None, PARSED_TIME.replace(microsecond=250_000)),
            ("u", "i", 0, None),
            (None, None, None, None),
        ],
    )


def test_empty_list_is_exported_as_empty_unquoted_field(spark, tmp_path):
    recs_df = make_dataframe(
        spark, schemas.PACKED_LISTS_SCHEMA, [("01", "a b"), ("02", None), ("03", "")]
    )
    export = write_export(recs_df.coalesce(1), str(tmp_path))
    (part_file,) = Path(export.path(RECOMMENDATIONS_CSV.file_name)).glob("*.csv")
    assert part_file.read_text() == "USER_ID,RECOMMENDED_ITEMS\n01,a b\n02,\n03,\n"
    assert_rows(
        read_export(spark, str(part_file)), [("01", "a b"), ("02", None), ("03", None)]
    )


def test_export_replaces_previous_export(spark, tmp_path):
    for rows in [("a", "x"), ("b", "y")], [("c", "z")], []:
        write_export(
            make_dataframe(spark, schemas.PACKED_LISTS_SCHEMA, rows), str(tmp_path)
        )
        assert_rows(read_export(spark, str(tmp_path)), rows)


def test_reading_uncommitted_export_raises(spark, tmp_path, stopped_before_commit):
    with stopped_before_commit():
        write_export(
            make_dataframe(spark, schemas.PACKED_LISTS_SCHEMA, [("a", "x")]),
            str(tmp_path),
        )
    with pytest.raises(FileNotFoundError):
        read_export(spark, str(tmp_path))


def test_lines_are_parsed_independently(spark):
    well_formed = {
        f"007, i ,0,{TIME_STRING}": ("007", " i ", 0),
        f'"u,1","i""2","1","{TIME_STRING}"': ("u,1", 'i"2', 1),
        f'"""",i,1,{TIME_STRING}': ('"', "i", 1),
    }
    rejected = {
        "": "empty_line",
        HEADER: "bad_label",
        "u,i,1": "not_four_fields",
        f"u,i,1,{TIME_STRING},": "not_four_fields",
        f'u,"i,1,{TIME_STRING}': "not_four_fields",
        f'u"x,i,1,{TIME_STRING}': "not_four_fields",
        f'"u"x,i,1,{TIME_STRING}': "not_four_fields",
        '"' + 'x""' * 20_000: "not_four_fields",
        f'"",i,1,{TIME_STRING}': "empty_id",
        f"u,i,01,{TIME_STRING}": "bad_label",
        f"u,i, 1,{TIME_STRING}": "bad_label",
        f"u,i,1,{TIME_STRING} ": "bad_time",
        f"u,i,1,{TIME_STRING}.5": "bad_time",
        "u,i,1,2025-02-29 10:00:00": "bad_time",
        "u,i,1,2025-03-09 24:00:00": "bad_time",
        "u,i,1,2025-03-09 10:00:60": "bad_time",
        "u,i,1,2025-3-9 10:00:00": "bad_time",
        "u,i,1,0000-01-01 00:00:00": "bad_time",
    }
    lines = [
        ("f", n, line) for n, line in enumerate([*well_formed, *rejected], start=2)
    ]
    expected = [(line, *send, PARSED_TIME, None) for line, send in well_formed.items()]
    expected += [
        (line, None, None, None, None, reason) for line, reason in rejected.items()
    ]
    parsed_df = parse_lines(make_dataframe(spark, schemas.LOG_LINES_SCHEMA, lines))
    assert_rows(parsed_df.drop("file_name", "line_no"), expected)


def test_line_numbers_follow_file_order_across_partitions(spark, tmp_path, override):
    override("spark.sql.files.maxPartitionBytes", 500)
    files = {
        "long.csv": [f"line {n}" if n % 50 else "" for n in range(499)],
        "short.csv": [HEADER],
    }
    for name, lines in files.items():
        write_file(tmp_path, "\r\n".join(lines), name)
    expected = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    assert_rows(read_log_lines(spark, str(tmp_path)), expected)
