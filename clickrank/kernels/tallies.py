"""Aggregate each user's sends from rows that Spark has shuffled and grouped by user."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROWS_PER_STEP = 1 << 16


class Sums(NamedTuple):
    """Impression and click counts, with a row per period and a column per distinct (user, key)."""

    users: np.ndarray
    keys: np.ndarray
    imps: np.ndarray
    clicks: np.ndarray

    @classmethod
    def of(cls, users: np.ndarray, keys: np.ndarray, *counts: np.ndarray) -> "Sums":
        """Sum the counts by (user, key), ignoring negative keys."""
        packed_keys = users.astype(np.int64) << 32 | keys
        order = np.argsort(packed_keys, kind="stable")[np.count_nonzero(keys < 0) :]
        group_ends = np.flatnonzero(np.diff(packed_keys[order], append=-1))
        cumsums = [
            arr.take(order, axis=1).cumsum(axis=1).take(group_ends, axis=1)
            for arr in counts
        ]
        rows = order[group_ends]
        return cls(
            users[rows], keys[rows], *[np.diff(arr, prepend=0) for arr in cumsums]
        )

    def where(self, period: int, kept: np.ndarray) -> "Sums":
        """Return one period's sums as 1-D arrays, filtered to columns where `kept` is non-zero."""
        idx = np.flatnonzero(kept)
        return Sums(
            self.users[idx],
            self.keys[idx],
            self.imps[period][idx],
            self.clicks[period][idx],
        )


def tally(
    batches: Iterable[pa.RecordBatch],
    user_columns: Sequence[str],
    labels: Sequence[str],
    periods: Sequence[str],
    sorted_by: str = "user_id",
) -> Iterator[pa.RecordBatch]:
    """Yield a profile per user row (null `slot`) and partial item aggregates over those profiles.

    A row with a slot represents `copies` sends, weighted in each period by that period's column.
    All rows of a user must have the same `sorted_by` value, which other users may share.
    Rows with a value in the optional `earlier` column are existing profiles to add each period to.
    """
    for rows in _user_aligned_batches(batches, sorted_by):
        earlier = None
        if "earlier" in rows.column_names:
            is_new = rows["earlier"].is_null().to_numpy()
            rows, earlier = rows.drop_columns("earlier").filter(is_new), rows.filter(
                ~is_new
            )
        ids = pc.dictionary_encode(
            rows["user_id"].combine_chunks(), null_encoding="encode"
        )
        user_indices = ids.indices.to_numpy()
        n_users = len(ids.dictionary)
        is_user = rows["slot"].is_null().to_numpy()
        profile_counts = np.bincount(user_indices[is_user], minlength=n_users)
        sends = rows.select(["slot", "clicked", "copies", *labels, *periods]).filter(
            ~is_user
        )

        imps = (
            np.array([sends[name].to_numpy() for name in periods])
            * sends["copies"].to_numpy()
        )
        users, counts = user_indices[~is_user], (
            imps,
            imps * sends["clicked"].to_numpy(),
        )
        item_sums = Sums.of(users, sends["slot"].to_numpy(), *counts)
        codes = np.concatenate(
            [sends[name].fill_null(-1).to_numpy() for name in labels]
        )
        users, *counts = (np.tile(arr, len(labels)) for arr in (users, *counts))
        label_sums = Sums.of(users, codes, *counts)

        slots, slot_indices = np.unique(item_sums.keys, return_inverse=True)
        profiles = {name: rows[name].filter(is_user) for name in user_columns}
        items = {"slot": slots}
        for n, period in enumerate(periods):
            for name, values in _profile_fields(
                item_sums, label_sums, n, n_users
            ).items():
                profiles[f"{period}_{name}"] = values.take(user_indices[is_user])
            imps = item_sums.imps[n]
            clicks = item_sums.clicks[n]
            metrics = {
                "item_imps": imps,
                "item_clicks": clicks,
                "squared_norm": clicks**2.0,
            }
            for name, values in metrics.items():
                items[f"{period}_{name}"] = _sum_by_index(
                    slot_indices, values * profile_counts[item_sums.users], len(slots)
                )
        if earlier is not None:
            profiles = _merged(earlier, pa.table(profiles), user_columns, periods)
        tables = [pa.table(profiles), pa.table(items)]
        yield from pa.concat_tables(
            tables, promote_options="default"
        ).combine_chunks().to_batches()


def _profile_fields(
    item_sums: Sums, label_sums: Sums, period: int, n_users: int
) -> dict[str, pa.Array]:
    activity = label_sums.imps[period] | label_sums.clicks[period]
    clicks = item_sums.clicks[period]
    return {
        "user_imps": _sum_by_index(item_sums.users, item_sums.imps[period], n_users),
        "user_clicks": _sum_by_index(item_sums.users, clicks, n_users),
        "user_tastes": _build_preference_maps(
            label_sums.where(period, activity), n_users
        ),
        "clicked": _click_rows(item_sums.where(period, clicks), n_users),
    }


def _merged(
    earlier: pa.Table,
    updates: pa.Table,
    user_columns: Sequence[str],
    periods: Sequence[str],
) -> dict[str, pa.Array]:
    """Merge each period's `updates` into the `earlier` profiles, using a full outer join on user."""
    sides = {
        "old": earlier.select([*user_columns, "earlier"]).flatten(),
        "new": updates,
    }
    ids = [
        pa.table({"id": table["user_id"], side: np.arange(len(table))})
        for side, table in sides.items()
    ]
    row_indices = ids[0].join(ids[1], "id", join_type="full outer", use_threads=False)
    old, new = (table.take(row_indices[side]) for side, table in sides.items())
    has_update = row_indices["new"].is_valid()
    merged = {
        name: pc.if_else(has_update, new[name], old[name]) for name in user_columns
    }
    for period in periods:
        fields = _merge_profile_fields(old, new, period)
        merged |= {f"{period}_{name}": values for name, values in fields.items()}
    return merged


def _merge_profile_fields(
    old: pa.Table, new: pa.Table, period: str
) -> dict[str, pa.Array]:
    def get_old_and_new(name: str) -> list[pa.Array]:
        return [
            col.combine_chunks()
            for col in (old[f"earlier.{name}"], new[f"{period}_{name}"])
        ]

    previous, delta = get_old_and_new("clicked")
    label_sums = _entry_sums(get_old_and_new("user_tastes"))
    item_sums = _entry_sums([previous, delta])
    unchanged = pa.array(np.diff(delta.offsets) == 0)
    return {
        "user_imps": pc.add(
            *[col.fill_null(0) for col in get_old_and_new("user_imps")]
        ),
        "user_clicks": pc.add(
            *[col.fill_null(0) for col in get_old_and_new("user_clicks")]
        ),
        "user_tastes": _build_preference_maps(
            label_sums.where(0, label_sums.imps[0] > 0), len(new)
        ),
        "clicked": _click_rows(item_sums.where(0, item_sums.clicks[0] > 0), len(new)),
        "former_clicked": pa.ListArray.from_arrays(
            previous.offsets, previous.values, mask=unchanged
        ),
    }


def _entry_sums(columns: Sequence[pa.ListArray]) -> Sums:
    """Sum preference or clicked-item columns by (user, key); a click's `n` is used for both counts."""
    users = [np.repeat(np.arange(len(col)), np.diff(col.offsets)) for col in columns]
    entries = [
        pa.Table.from_struct_array(col.values).flatten().columns for col in columns
    ]
    keys, *counts = (
        np.concatenate([col.to_numpy() for col in field]) for field in zip(*entries)
    )
    return Sums.of(np.concatenate(users), keys, counts[0][None], counts[-1][None])


def _build_preference_maps(sums: Sums, n_users: int) -> pa.MapArray:
    counts = pa.StructArray.from_arrays([sums.imps, sums.clicks], ["imps", "clicks"])
    return pa.MapArray.from_arrays(
        _user_offsets(sums.users, n_users), sums.keys, counts
    )


def _click_rows(sums: Sums, n_users: int) -> pa.ListArray:
    entries = pa.StructArray.from_arrays([sums.keys, sums.clicks], ["slot", "n"])
    return pa.ListArray.from_arrays(_user_offsets(sums.users, n_users), entries)


def _user_offsets(users: np.ndarray, n_users: int) -> np.ndarray:
    return np.searchsorted(users, np.arange(n_users + 1)).astype(np.int32)


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> pa.Array:
    sums = np.zeros(size, values.dtype)
    np.add.at(sums, indices, values)
    return pa.array(sums)


def _user_aligned_batches(
    batches: Iterable[pa.RecordBatch], sorted_by: str
) -> Iterator[pa.Table]:
    """Rebatch the input so that a user's rows are never split across batches."""
    buffer, n_new_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_new_rows += len(batch)
        if n_new_rows >= ROWS_PER_STEP:
            rows = pa.Table.from_batches(buffer)
            ids = rows[sorted_by]
            split_index = (
                len(rows) - pc.sum(pc.equal(ids, ids[-1]), min_count=0).as_py()
            )
            buffer = rows.slice(split_index).to_batches()
            n_new_rows = 0
            if split_index:
                yield rows.slice(0, split_index)
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
