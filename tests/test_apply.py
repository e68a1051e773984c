"""Tests for write conflict resolution, using examples and a sequential reference implementation."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.operators import apply
from rowtide.operators.history import inverse_feed
from rowtide.schema import EVENT_TYPES, PAYLOAD_COLUMNS
from tests.support import apply_sequentially, to_dicts, create_df, record, tags_by_id

HISTORIES = {
    "an insert overwrites": (
        [record("insert", "A", 1, tags="x"), record("insert", "A", 2, tags="y")],
        {"A": "y"},
    ),
    "an update creates": ([record("update_after", "A", tags="y")], {"A": "y"}),
    "null overwrites": (
        [record("insert", "A", 1, tags="x"), record("update_after", "A", 2)],
        {"A": None},
    ),
    "deleting an absent id is harmless": ([record("delete", "A")], {}),
    "a before image writes nothing": (
        [record("insert", "A", 1, tags="x"), record("update_before", "A", 2, tags="z")],
        {"A": "x"},
    ),
    "a key change leaves the old row": (
        [
            record("insert", "A", 1, tags="x"),
            record("update_before", "A", 2),
            record("update_after", "B", 2, 2),
        ],
        {"A": "x", "B": None},
    ),
    "a deleted id can return": (
        [record("delete", "A", 2), record("insert", "A", 3, tags="y")],
        {"A": "y"},
    ),
    "log order beats arrival and clock": (
        [
            record("update_after", "A", 2, tags="new"),
            record("insert", "A", 1, tags="old", epoch_seconds=99),
        ],
        {"A": "new"},
    ),
    "a late write does not revive": (
        [record("delete", "A", 2), record("insert", "A", 1)],
        {},
    ),
    "a delete wins a tie": (
        [record("delete", "A"), record("insert", "A", tags="x")],
        {},
    ),
    "ties go by bytes": (
        [
            record("insert", "A", tags="\U0001f600"),
            record("insert", "A", tags="\uff5f"),
        ],
        {"A": "\U0001f600"},
    ),
    "a null position ranks lowest": (
        [record("delete", "A", None), record("insert", "A", -1, None)],
        {"A": None},
    ),
    "ids compare exactly": (
        [record("insert", "A"), record("delete", "a", 2), record("delete", "A ", 2)],
        {"A": None},
    ),
    "invalid records change nothing": (
        [record("INSERT", "A"), record("insert", None)],
        {},
    ),
}

changes = st.builds(
    record,
    event_type=st.sampled_from(EVENT_TYPES),
    contract_id=st.sampled_from(["A", "B", "", None]),
    log_sequence=st.none() | st.integers(-1, 2),
    event_number=st.none() | st.integers(0, 2),
    channels=st.sampled_from([None, "", "\0"]),
    tags=st.none() | st.text(max_size=2),
)


def collect_current_table(state_df):
    return {
        row["contract_id"]: tuple(row[name] for name in PAYLOAD_COLUMNS)
        for row in to_dicts(apply.get_current_table(state_df))
    }


@pytest.mark.parametrize("rule", HISTORIES)
def test_change_history_produces_expected_table(spark, rule):
    history, expected = HISTORIES[rule]
    assert (
        tags_by_id(
            apply.get_current_table(
                apply.to_state(create_df(spark, "change_records", history))
            )
        )
        == expected
    )


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(st.lists(changes, min_size=5, max_size=25), st.data())
def test_result_is_independent_of_order_batching_and_duplicates(spark, feed, data):
    delivered = data.draw(
        st.permutations(feed + data.draw(st.lists(st.sampled_from(feed), max_size=5)))
    )
    split = data.draw(st.integers(0, len(delivered)))
    first_df, second_df = (
        create_df(spark, "change_records", batch)
        for batch in (delivered[:split], delivered[split:])
    )
    assert collect_current_table(
        apply.union_changes(apply.get_latest_rows(apply.to_state(first_df)), second_df)
    ) == apply_sequentially(feed)


def test_partial_images_forward_fill_columns_but_not_across_a_delete(spark):
    feed = [
        record("insert", "A", 1, product_ids="before the delete"),
        record("delete", "A", 2, service_ids="in the delete"),
        record("insert", "A", 3, channels="web", tags="old"),
        record("update_after", "A", 4, tags=""),
        record("update_after", "A", 5),
        record("insert", "B", 1),
        record("delete", "B", 1),
    ]
    (row,) = to_dicts(
        apply.apply_partial_images(create_df(spark, "change_records", feed))
    )
    assert row == {
        **dict.fromkeys(PAYLOAD_COLUMNS),
        "contract_id": "A",
        "channels": "web",
        "tags": "",
    }


def test_only_later_changes_override_initial_load(spark):
    dump_df = create_df(
        spark,
        "source_contracts",
        [{"contract_id": key, "tags": "dumped"} for key in "AB"],
    )
    state_df = apply.to_state(apply.rows_to_inserts(dump_df, apply.DumpPosition(10, 0)))
    feed_df = create_df(
        spark,
        "change_records",
        [record("delete", "A", 9), record("update_after", "B", 11, tags="later")],
    )
    assert tags_by_id(
        apply.get_current_table(apply.union_changes(state_df, feed_df))
    ) == {"A": "dumped", "B": "later"}


def test_inverse_feed_rolls_back_table(spark):
    good = [record("insert", "A", 1, tags="a"), record("insert", "B", 2, tags="b")]
    bad = [
        record("update_before", "A", 3, 1, tags="a"),
        record("update_after", "A", 3, 2, tags="spoilt"),
        record("delete", "A", 4, tags="spoilt"),
        record("delete", "B", 5, tags="b"),
        record("insert", "C", 6),
    ]
    inverse = to_dicts(
        inverse_feed(
            create_df(spark, "change_records", good + bad + bad), rollback_sequence=2
        )
    )
    replayed = [
        {**change, "log_sequence": 100 + change["undo_order"]} for change in inverse
    ]
    assert apply_sequentially(good + bad + replayed) == apply_sequentially(good)
