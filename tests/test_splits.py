from datetime import datetime, timedelta

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from clickrank import schemas
from clickrank.config import ModelConfig
from clickrank.operators.log import SendLog
from clickrank.operators.splits import split_by_time
from tests.comparison import assert_rows
from tests.datasets import START_TIME, make_dataframe

# Keep cardinality low so that split boundaries fall within ties and duplicate rows.
TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 3, 9, 0, 0),
    datetime(2025, 3, 9, 2, 30),
    datetime(9999, 12, 31, 23, 59, 59),
]
SENDS = st.tuples(
    st.sampled_from(["", "a'"]),
    st.sampled_from("xy"),
    st.integers(0, 1),
    st.sampled_from(TIMES),
)


def make_send_log(spark, sends: list[tuple]) -> SendLog:
    return SendLog(
        make_dataframe(spark, schemas.SENDS_SCHEMA, sends),
        make_dataframe(spark, schemas.USERS_SCHEMA, [("", None), ("a'", None)]),
        make_dataframe(
            spark, schemas.ITEMS_SCHEMA, [("x", None, None), ("y", None, None)]
        ),
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(sends=st.lists(SENDS, max_size=40))
@example(sends=[("a'", "x", 1, START_TIME)] * 25)
@example(sends=[("a'", "x", 1, START_TIME), ("a'", "x", 0, START_TIME)])
def test_periods_are_slices_of_sorted_log(spark, sends):
    sorted_sends = sorted(sends, key=lambda send: (send[3], *send[:3]))
    n_history = len(sends) * 9 // 10
    n_p1 = n_history * 9 // 10
    period_names = (
        ["p1"] * n_p1
        + ["p2"] * (n_history - n_p1)
        + ["test"] * (len(sends) - n_history)
    )

    splits = split_by_time(
        make_send_log(spark, [*sends, ("unknown", "x", 1, TIMES[2])])
    )
    assert_rows(
        splits.labelled().valid(),
        [(*send, name) for send, name in zip(sorted_sends, period_names)],
    )
    assert_rows(splits.history.valid(), sorted_sends[:n_history])


def test_split_sizes_are_unaffected_by_floating_point_error(spark):
    sends = [("a'", "x", 1, START_TIME + timedelta(hours=n)) for n in range(100)]
    splits = split_by_time(
        make_send_log(spark, sends), ModelConfig(history_share=0.58, p1_share=0.5)
    )
    assert [len(period) for period in splits.positions.values()] == [29, 29, 42]


@pytest.mark.parametrize(
    "setting", [{"history_share": 1.0}, {"p1_share": 0.0}, {"c": 0.0}]
)
def test_invalid_config_is_rejected(setting):
    with pytest.raises(ValueError):
        ModelConfig(**setting)
