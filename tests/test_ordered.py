"""Test row numbers, running aggregates and non-negative balances with keys spanning many partitions."""

import math
import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.support.frames import (
    assert_rows_equal,
    configured,
    create_df,
    listed,
    force_small_tasks,
)
from tests.support.serial import compute_guarded_balances
from tillbook.operators.balance import (
    _non_negative_running_sums,
    _SliceSummary,
    compute_non_negative_balance,
)
from tillbook.operators.ordered import assign_row_numbers, with_running_aggregates


def test_row_numbers_follow_sort_order_across_partitions(spark):
    ids = random.Random(1).sample(range(-(2**40), 2**40), 500)
    with force_small_tasks(spark, 50):
        df, last_number = assign_row_numbers(
            create_df(spark, "id long", zip(ids)), "id", "number", after=2**33
        )
    assert last_number == 2**33 + 500
    assert sorted(listed(df)) == list(
        zip(sorted(ids), range(2**33 + 1, last_number + 1))
    )


def test_assign_row_numbers_preserves_counter_on_empty_input(spark):
    df, last_number = assign_row_numbers(
        create_df(spark, "id long", []), "id", "number", after=7
    )
    assert (listed(df), last_number) == ([], 7)


@pytest.mark.parametrize("ties", [False, True])
def test_running_aggregates_with_skewed_key_distribution(spark, ties):
    rng = random.Random(2)
    rows = [
        (
            rng.choice("aaaaaabbbcdefgh"),
            n // 3 if ties else n,
            rng.choice([None, *range(-9, 9)]),
        )
        for n in range(400)
    ]
    expected = []
    for key, seq, value in rows:
        preceding = [v for k, s, v in rows if k == key and s > seq and v is not None]
        stats = (
            (sum(preceding), min(preceding), max(preceding))
            if preceding
            else (None,) * 3
        )
        expected.append((key, seq, value, *stats))

    df = create_df(spark, "key string, turn long, value long", rows)
    aggregates = {
        agg_name: (agg_name, col("value")) for agg_name in ("sum", "min", "max")
    }
    with force_small_tasks(spark, 60):
        assert_rows_equal(
            with_running_aggregates(df, "key", [desc("turn")], aggregates, ties=ties),
            expected,
        )


def compute_balances(spark, opening_balances, changes):
    accounts_df = create_df(spark, "key long, opening long", opening_balances.items())
    changes_df = create_df(spark, "key long, turn long, change int", changes)
    balances_df = compute_non_negative_balance(
        changes_df, accounts_df, "turn", col("change")
    )
    return balances_df.select("turn", "applied", "balance")


def test_rejected_change_does_not_block_later_smaller_change(spark):
    changes = [(1, 1, -6), (1, 2, -7), (1, 3, -4), (1, 4, -1)]
    changes += [(2, 5, None), (2, 6, -99), (3, 7, -1)]
    assert sorted(listed(compute_balances(spark, {1: 10, 2: 10}, changes))) == [
        (1, True, 4),
        (2, False, 4),
        (3, True, 0),
        (4, False, 0),
        (5, True, None),
        (6, True, None),
        (7, True, None),
    ]


@pytest.mark.parametrize(
    "opening, amounts",
    [
        pytest.param(10**6, [-3, -1, 2], id="never short"),
        pytest.param(2000, [-1, -2, -40], id="runs out"),
        pytest.param(2002, [-6, -12], id="leaves a remainder that nothing fits"),
        pytest.param(5, [-30, -7, -1, 2, 9, 20], id="hovers at zero"),
        pytest.param(2, [-18, -6, 6, 12], id="hovers in steps of six"),
        pytest.param(-4, [-1] * 500 + [1] * 500 + [9], id="starts negative"),
        pytest.param(50, [-5, 3] * 400 + [None], id="turns null"),
        pytest.param(None, [-5, 3], id="starts null"),
    ],
)
def test_hot_key_is_split_across_partitions_and_matches_serial_result(
    spark, opening, amounts
):
    rng = random.Random(3)
    opening_balances = {1: 20, 2: opening, 3: 700, 2**60 + 1: 5, 2**60 + 2: 0}
    keys = rng.choices(list(opening_balances), weights=[1, 30, 8, 1, 1], k=2000)
    changes = sorted((key, seq, rng.choice(amounts)) for seq, key in enumerate(keys))
    expected = []
    for key, group in groupby(changes, lambda change: change[0]):
        _, seqs, deltas = zip(*group)
        expected += [
            (seq, *step)
            for seq, step in zip(
                seqs, compute_guarded_balances(opening_balances[key], deltas)
            )
        ]

    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 64}
    with force_small_tasks(spark, 200), configured(spark, small_batch_conf):
        balances_df = compute_balances(spark, opening_balances, changes).withColumn(
            "task", spark_partition_id()
        )
        rows = listed(balances_df)
    assert_rows_equal([row[:3] for row in rows], expected)
    assert len({partition_id for seq, *_, partition_id in rows if keys[seq] == 2}) >= 5


@settings(deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=1), st.integers(-5, 30), st.integers(-5, 30)
)
def test_slice_summary_returns_exact_closing_balance_or_none(
    changes, base_opening, new_opening
):
    steps = compute_guarded_balances(base_opening, changes)
    balances = [base_opening] + [balance for _, balance in steps]
    candidate_balances = [
        balance + change for balance, change in zip(balances, changes)
    ]
    summary = _SliceSummary(
        opening=base_opening,
        closing=balances[-1],
        total=sum(changes),
        lowest_total=min(accumulate(changes)),
        lowest_applied=min(
            (value for value in candidate_balances if value >= 0), default=math.inf
        ),
        highest_refused=max(
            (value for value in candidate_balances if value < 0), default=-math.inf
        ),
    )
    assert summary.closing_from(base_opening) == balances[-1]
    assert summary.closing_from(new_opening) in (
        None,
        compute_guarded_balances(new_opening, changes)[-1][1],
    )


AMOUNT_STRATEGY = st.one_of(
    st.integers(-9, 9), st.sampled_from([None, 2**31 - 1, -(2**31)])
)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(AMOUNT_STRATEGY, st.lists(AMOUNT_STRATEGY, min_size=1)), min_size=1
    )
)
def test_vectorized_running_sums_match_serial_result_per_key(accounts):
    opening_balances, groups = zip(*accounts)
    changes = np.array([change for group in groups for change in group], dtype=float)
    offsets = np.cumsum([0, *map(len, groups[:-1])])
    candidate_balances, actual = _non_negative_running_sums(
        changes, offsets, np.array(opening_balances, dtype=float)
    )
    applied, expected = zip(
        *(step for account in accounts for step in compute_guarded_balances(*account))
    )
    np.testing.assert_array_equal(actual, np.array(expected, dtype=float))
    np.testing.assert_array_equal(~(candidate_balances < 0), applied)
