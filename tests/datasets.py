"""Small test datasets. All IDs, labels and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clickrank.sources.tables import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
HEADER = "USER_ID,ITEM_ID,INTERACTION,TIMESTAMP"
# The log spans New York's daylight saving transition, when clocks skip from 02:00 to 03:00.
START_TIME = datetime(2025, 3, 1, 2, 30)

AGE_BUCKETS = ["18-24", "25-34", "25–34", "35-44", "35-44 ", None]
CATEGORIES = [
    "Garden",
    "Kitchen",
    "kitchen",
    "Toys, Games",
    '12" Records',
    "文具",
    None,
]
PRICE_BUCKETS = ["$0-$19", "$150+", "$20-$79", " $20-$79", None]
# IDs that look like numbers, need quoting, or sort differently in UTF-8 and UTF-16.
ITEM_IDS = [
    "004217",
    "0004217",
    "12e034",
    "2",
    "10",
    "～",
    "\U0001f3af",
    "o'k",
    'a"b,c',
]
USER_IDS = ["007", "7", "Ünï", "back\\slash", "#hash"]


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    fields = [column.split() for column in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], ARROW_TYPES[data_type])
            for i, (name, data_type) in enumerate(fields)
        }
    )


def make_dataframe(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_part(data_dir: Path, table_name: str, part: int, rows: list[tuple]) -> None:
    path = data_dir / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS[table_name], rows), path / f"part-{part}.parquet"
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as two part files so that tests do not depend on a single partition."""
    for table_name in TABLE_SCHEMAS:
        for part in range(2):
            write_part(data_dir, table_name, part, tables.get(table_name, [])[part::2])
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all tables with nulls, duplicates, unknown IDs, hot keys and ties at both splits."""
    rng = random.Random(7)
    item_ids = ITEM_IDS + [f"i{n:02}" for n in range(31)]
    user_ids = USER_IDS + [f"u{n:02}" for n in range(55)]
    items = [
        (item, rng.choice(CATEGORIES), rng.choice(PRICE_BUCKETS)) for item in item_ids
    ]
    items += [(f"unsent{n}", "Telescopes", "$150+") for n in range(3)] + [
        ("late", None, None)
    ]
    users = [(user, rng.choice(AGE_BUCKETS)) for user in user_ids]
    users += [
        ("monitor", "18-24"),
        ("collector", "25-34"),
        ("ignorer", None),
        ("idle", "60-74"),
    ]
    users += [("new0", "75+"), ("new1", "18-24"), ("new2", None), ("new3", "18-24")]
    request_user_ids = [*user_ids[:12], *["monitor"] * 9, None, "U07", "idle", "new2"]
    return {
        "interactions": _generate_sends(rng, user_ids, item_ids),
        "ad_users": users,
        "ad_items": items,
        "log_lines": _generate_log_lines(rng, user_ids, item_ids),
        "exported_lists": _generate_recommendations(rng, user_ids, item_ids),
        "user_requests": [
            (3 * n, user, None if n % 7 == 0 else START_TIME - timedelta(hours=n))
            for n, user in enumerate(request_user_ids)
        ],
        "serving_weights": [
            ("intercept", -3.0),
            ("user_ctr", 0.8),
            ("user_imps", -0.002),
            ("item_ctr", 2.1),
            ("item_imps", 0.001),
            ("user_cat_ctr", 1.9),
            ("user_price_ctr", -1.2),
            ("age_cat_ctr", 0.9),
            ("cf_score", 0.05),
            ("age_bucket_18-24", 0.05),
            ("age_bucket_35-44 ", -0.3),
            ("category_Kitchen", 0.15),
            ("category_Toys, Games", -0.06),
            ("category_Telescopes", 0.7),
            ("category_Fax Paper", 5.0),
            ("price_bucket_$150+", -0.1),
        ],
    }


def _generate_sends(
    rng: random.Random, user_ids: list[str], item_ids: list[str]
) -> list[tuple]:
    click_probs = {item: rng.uniform(0.05, 0.7) for item in item_ids}

    def make_send(start_day: int, end_day: int, user: str | None = None) -> tuple:
        item = item_ids[0] if rng.random() < 0.2 else rng.choice(item_ids)
        ts = START_TIME + timedelta(hours=rng.randrange(24 * start_day, 24 * end_day))
        return (
            user or rng.choice(user_ids),
            item,
            int(rng.random() < click_probs[item]),
            ts,
        )

    # 2,000 valid rows, split after rows 1,620 and 1,800. Both boundaries fall between duplicates.
    sends = [make_send(0, 20) for _ in range(1158)] + [
        make_send(0, 20, "monitor") for _ in range(400)
    ]
    sends += [("collector", item, 1, START_TIME) for item in item_ids]
    sends += [("ignorer", item, 0, START_TIME) for item in item_ids[:12]]
    sends += [("u01", "o'k", 1, START_TIME + timedelta(days=20))] * 16
    sends += [make_send(21, 24) for _ in range(169)]
    sends += [("back\\slash", "i03", 0, START_TIME + timedelta(days=24))] * 20
    sends += [make_send(25, 28) for _ in range(140)] + [
        make_send(25, 28, "monitor") for _ in range(30)
    ]
    sends += [
        make_send(25, 28, user)
        for user in ["new0", "new1", "new2", "new3", "collector"] * 2
    ]
    sends += [("ignorer", "late", 1, START_TIME + timedelta(days=28))] * 2
    sends += [
        (f"new{n}", item_ids[n], 1, START_TIME + timedelta(days=28)) for n in range(3)
    ]
    sends += [
        (None, "i01", 1, START_TIME),
        ("u01", None, 1, START_TIME),
        ("u01", "i01", None, START_TIME),
        ("u01", "i01", 1, None),
        ("u01", "i01", 2, START_TIME),
        ("u01", "i01", -1, START_TIME + timedelta(days=27)),
        ("U01", "i01", 1, START_TIME + timedelta(days=24)),
        ("gone", "i01", 1, START_TIME + timedelta(days=27)),
        ("idle", "i01 ", 1, START_TIME + timedelta(days=27)),
        (None, None, None, None),
        (None, None, None, None),
    ]
    rng.shuffle(sends)
    return sends


def _generate_recommendations(
    rng: random.Random, user_ids: list[str], item_ids: list[str]
) -> list[tuple]:
    recommendations = [
        (user, " ".join(rng.choices(item_ids, k=10))) for user in user_ids[:45]
    ]
    return recommendations + [
        ("u45", None),
        ("u46", ""),
        ("u47", " \t "),
        ("u48", "  i01\ti02\n004217\r\n004217\x0bretired\x0cI03 "),
        ("u49", "i01 i02"),
        ("monitor", " ".join(item_ids * 2)),
        ("new1", " ".join(reversed(item_ids))),
        ("gone", "i01 i02"),
    ]


def _generate_log_lines(
    rng: random.Random, user_ids: list[str], item_ids: list[str]
) -> list[tuple]:
    def make_line() -> str:
        ts = START_TIME + timedelta(days=30, hours=rng.randrange(-200, 72))
        fields = (
            rng.choice(user_ids),
            rng.choice(item_ids),
            str(rng.randrange(2)),
            str(ts),
        )
        return ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if '"' in field or rng.random() < 0.2
                else field
            )
            for field in fields
        )

    edge_case_lines = [
        "",
        HEADER,
        "idle,unsent0,1,2025-03-09 02:30:00",
        "idle,unsent0,1,2025-03-09 02:30:00",
        "gone,i01,1,2025-04-01 10:00:00",
        "u01, i01,1,2025-04-01 10:00:00",
        "u01,i01,yes,2025-04-01 10:00:00",
        "u01,i01,1,2025-04-31 10:00:00",
        "u01,i01,1,2025-04-01 10:00:00,retry",
        'u01,"i01,1,2025-04-01 10:00:00',
        "u01;i01;1;2025-04-01 10:00:00",
        ",i01,1,2025-04-01 10:00:00",
        '"' + "x" * 5000,
    ]
    lines_by_file = {
        "monday.csv": [
            HEADER,
            *[make_line() for _ in range(60)],
            *edge_case_lines,
            make_line(),
        ],
        "tuesday.csv": ["\ufeff" + HEADER, *[make_line() for _ in range(40)]],
        "headless.csv": [make_line(), make_line()],
        "empty.csv": [HEADER],
    }
    return [
        (name, n, text)
        for name, lines in lines_by_file.items()
        for n, text in enumerate(lines, 1)
    ]
