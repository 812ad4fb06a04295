"""Test the generic operators against plain Python reference implementations, including skewed keys."""

import random
from collections import Counter
from collections import Counter
from datetime import date
from itertools import groupby, product

from pyspark.sql import functions as F

from chargeatlas.functions.months import MonthRange, shift_month
from chargeatlas.operators.components import with_component
from chargeatlas.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    lookup_join,
    salted_join,
)
from chargeatlas.operators.monthly import running_totals
from chargeatlas.operators.ordering import find_runs, number_rows
from chargeatlas.operators.spelling import edit_distance, probe_keys, segment_keys
from chargeatlas.session import default_settings
from tests import brute_force
from tests.builders import make_dataframe, to_sorted_tuples
from tests.comparison import get_physical_plan


def test_lookup_is_broadcast_based_on_measured_size(spark):
    def get_join_plan(text_length):
        lookup_df = spark.range(10).withColumn(
            "texts", F.array(F.struct(F.repeat(F.lit("x"), text_length)))
        )
        return get_physical_plan(
            spark.range(10**9).join(broadcast_if_small(lookup_df), "id", "left")
        )

    spark.conf.set(BROADCAST_LIMIT_SETTING, "5000")
    try:
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(1000)
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark):
    keys = [7] * 100 + [1, 2, 2, None, None]
    left_df = make_dataframe(spark, enumerate([*keys, 3]), "a long, key long")
    right_df = make_dataframe(spark, enumerate(keys), "b long, key long")
    salted_df = salted_join(
        left_df, right_df, "key", "left", spread_by="a", rows_per_lane=4
    )
    assert to_sorted_tuples(salted_df) == to_sorted_tuples(
        left_df.join(right_df, "key", "left")
    )
    assert (
        max(Counter(to_sorted_tuples(salted_df, F.spark_partition_id())).values())
        < 6000
    )


def test_running_totals_include_increments_before_month_range(spark):
    rng = random.Random(2)
    months = [shift_month(date(2019, 1, 1), offset) for offset in range(30)]
    increments = [
        (key, month, rng.randint(1, 9))
        for key in range(12)
        for month in rng.sample(months, key // 2 + 1)
    ]
    increments += [(20, months[0], 5), (21, months[-1], 5)]
    df = make_dataframe(spark, increments, "key long, month_date date, n long")
    month_range = MonthRange(months[10], months[19])
    expected = [
        (
            key,
            month,
            sum(n for k, m, n in increments if (k, m) == (key, month)),
            sum(n for k, m, n in increments if k == key and m <= month),
        )
        for key, month in product(
            sorted({increment[0] for increment in increments}), months[10:20]
        )
    ]
    assert to_sorted_tuples(running_totals(df, "key", ["n"], month_range)) == expected
    assert to_sorted_tuples(
        running_totals(df, "key", ["n"], month_range, from_first_step=True)
    ) == [row for row in expected if row[3]]
    assert running_totals(df, "key", ["n"], MonthRange(months[5], months[4])).isEmpty()


def test_row_numbers_are_contiguous_regardless_of_partitioning(spark):
    rng = random.Random(3)
    rows = [("b", 1)] * 200 + [
        (rng.choice(["a", "b", "Ō", None]), rng.choice([1, 2, 3, None]))
        for _ in range(400)
    ]
    df = make_dataframe(spark, rows, "name string, value long")
    sorted_rows = to_sorted_tuples(df)
    names = [name for name, _ in sorted_rows]
    expected = [
        (index, index - names.index(row[0]), *row)
        for index, row in enumerate(sorted_rows)
    ]
    assert (
        to_sorted_tuples(
            number_rows(df.repartition(7), ["name", "value"], "overall", "within")
        )
        == expected
    )


def test_runs_of_hot_key_are_merged_across_partitions(spark):
    rng = random.Random(4)
    histories = {
        key: [rng.choice(["up", "down", None]) for _ in range(rng.randint(1, 8))]
        for key in range(20)
    }
    histories[5] = [
        state
        for _ in range(60)
        for state in [rng.choice(["up", "down", None])] * rng.randint(1, 9)
    ]
    histories[9] = ["up"] * 200 + [None] * 100 + ["up"]
    expected = []
    for key, states in sorted(histories.items()):
        runs = [
            (state, [time for time, _ in run])
            for state, run in groupby(enumerate(states), lambda event: event[1])
        ]
        for run_number, (state, times) in enumerate((run for run in runs if run[0]), 1):
            expected.append(
                (
                    key,
                    run_number,
                    state,
                    len(times),
                    times[0],
                    times[-1] + 1 if times[-1] + 1 < len(states) else None,
                )
            )
    events = [
        (key, time, state)
        for key, states in histories.items()
        for time, state in enumerate(states)
    ]
    rng.shuffle(events)
    many_partitions_session = spark.newSession()
    many_partitions_session.conf.set("spark.sql.shuffle.partitions", "23")
    runs_df = find_runs(
        make_dataframe(
            many_partitions_session, events, "key long, time long, state string"
        ),
        "key",
        ["time"],
        "state",
        F.isnotnull,
    )
    assert (
        to_sorted_tuples(
            runs_df,
            "key",
            "run_number",
            "state",
            "event_count",
            "first_event.time",
            "next_event.time",
        )
        == expected
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(300)] + [
        (400, node) for node in range(400, 550)
    ]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(110)]
    labelled_df = with_component(
        spark.range(800), "id", make_dataframe(spark, edges, "a long, b long")
    )
    components = {
        frozenset(members)
        for _, members in labelled_df.groupBy("component")
        .agg(F.collect_list("id"))
        .collect()
    }
    assert components == brute_force.connected_components(range(800), edges)


def test_blocking_keys_find_all_pairs_within_max_edit_distance(spark):
    rng = random.Random(6)
    words = sorted(
        {"".join(rng.choices("aō😀", k=rng.randint(0, 9))) for _ in range(250)}
    )
    distances = [
        (left, right, brute_force.levenshtein_distance(left, right))
        for left, right in product(words, words)
    ]
    words_df = make_dataframe(spark, [(word,) for word in words], "word string")
    for max_distance in (2, 3):
        probes_df = words_df.select(
            F.col("word").alias("a"),
            F.explode(probe_keys(F.col("word"), max_distance)).alias("key"),
        )
        index_df = words_df.select(
            F.col("word").alias("b"),
            F.explode(segment_keys(F.col("word"), max_distance)).alias("key"),
        )
        candidates_df = probes_df.join(index_df, "key").select(
            "a", "b", edit_distance("a", "b", max_distance).alias("edits")
        )
        matches_df = candidates_df.dropna().distinct()
        assert to_sorted_tuples(matches_df) == [
            pair for pair in distances if pair[2] <= max_distance
        ]


def test_non_broadcast_lookup_join_distributes_duplicate_rows_and_null_keys(
    spark, nothing_is_small
):
    df = spark.range(6000, numPartitions=12).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    key_counts_df = df.dropna().groupBy("key").count()
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_rows = (
            lookup_join(df, key_counts_df, "key", "left", uses="count")
            .select("*", F.spark_partition_id())
            .collect()
        )
    assert Counter(row[:2] for row in joined_rows) == Counter(
        map(tuple, df.join(key_counts_df, "key", "left").collect())
    )
    assert all(
        len({partition_id for key, _, partition_id in joined_rows if key == hot_key})
        > 1
        for hot_key in (0, None)
    )
