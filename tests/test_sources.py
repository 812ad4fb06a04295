"""Tests for file ingestion and table storage. All malformed data is synthetic."""

import random
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chargeatlas.operators.joins import BROADCAST_LIMIT_SETTING
from chargeatlas.session import default_settings, scratch_folder, shared_folder
from chargeatlas.sources.files import (
    UNREADABLE_LINES,
    load_csv,
    load_station_lines,
    write_csv,
)
from chargeatlas.sources.keyed import KeyedTable
from chargeatlas.sources.tables import (
    BOUNDARIES,
    REGISTER_COLUMNS,
    SCHEMAS,
    VEHICLES,
    SourceError,
    Sources,
    declared_schema,
)
from tests.builders import make_dataframe, to_sorted_tuples


def test_csv_round_trip_preserves_values(spark, store, tmp_path):
    rng = random.Random(10)
    tokens = [
        "",
        " ",
        "\t",
        ",",
        '"',
        '""',
        "\\",
        '\\"',
        "\n",
        "\r",
        "\r\n",
        "#",
        "NULL",
        "\\N",
        "007",
        "Ō",
        "😀",
        "\0",
        "﻿",
    ]
    rows = [
        [
            rng.choice([None, "".join(rng.choices(tokens, k=rng.randint(1, 4)))])
            for _ in range(9)
        ]
        for _ in range(3000)
    ]
    rows += [[value] * 9 for value in (None, "x" * 300_000, *tokens)] + [
        REGISTER_COLUMNS
    ] * 2
    register_df = make_dataframe(spark, rows, declared_schema(VEHICLES))
    write_csv(register_df, str(tmp_path / "download"), rows_per_file=500)
    for _ in range(2):
        load_csv(store, str(tmp_path / "download"), VEHICLES)
    assert to_sorted_tuples(
        Sources.in_folder(spark, store.root).vehicles
    ) == to_sorted_tuples(register_df)


def test_csv_with_missing_column_is_rejected_and_table_is_unchanged(store, tmp_path):
    download_dir = tmp_path / "download"
    download_dir.mkdir()
    (download_dir / "a.csv").write_bytes(
        ",".join(SCHEMAS[BOUNDARIES]).upper().encode() + b'\r\n001,,"", 2023,"a,b"\r\n'
    )
    load_csv(store, str(download_dir), BOUNDARIES, line_separator="\r\n")
    (download_dir / "b.csv").write_bytes(b"tla_code,tla_name\r\n002,Beta\r\n")
    with pytest.raises(SourceError, match="header"):
        load_csv(store, str(download_dir), BOUNDARIES, line_separator="\r\n")
    assert to_sorted_tuples(store.read(BOUNDARIES)) == [
        ("001", None, "", " 2023", "a,b")
    ]


def test_lines_that_are_not_json_objects_are_quarantined(store, tmp_path):
    valid_lines = [' {"b":1, "a":"\\u014c"}', "{}", "{}"]
    invalid_lines = ["5", "[{}]", '{"a":', "{} {}"]
    (tmp_path / "stations.jsonl").write_text("\n".join(valid_lines + invalid_lines))
    loaded_df = load_station_lines(store, str(tmp_path / "stations.jsonl"))
    assert to_sorted_tuples(loaded_df) == sorted(
        (line, line in valid_lines) for line in valid_lines + invalid_lines
    )
    assert to_sorted_tuples(store.read(UNREADABLE_LINES)) == [
        (line,) for line in invalid_lines
    ]


def test_catalog_tables_are_conformed_to_schema_and_missing_column_raises(spark):
    variant_df = spark.sql(
        """SELECT parse_json('{"OBJECTID": 1}') AS STATION_COLS, 1 AS extra"""
    )
    variant_df.createGlobalTempView("charging_station")
    spark.sql("SELECT '1' AS objectid").createGlobalTempView(VEHICLES)
    sources = Sources.in_catalog(spark, "global_temp")
    assert to_sorted_tuples(sources.stations) == [('{"OBJECTID":1}',)]
    with pytest.raises(SourceError, match="motive_power"):
        sources.table(VEHICLES)


def test_failed_write_is_not_visible_to_readers(spark, store):
    store.write("numbers", spark.range(3), run=1)
    with pytest.raises((Py4JJavaError, PySparkException)):
        store.write(
            "numbers",
            spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()),
            run=2,
        )
    assert (store.read("numbers").count(), store.notes("numbers")) == (3, {"run": 1})
    assert len(store.unused_paths("numbers")) == 1


def test_keyed_table_and_totals_stay_correct_across_loads_and_compaction(spark, store):
    rng = random.Random(11)
    schema = "id long, kind string, amount long"
    rows = [(None, "a", 1), (0, "a", 2), (0, "b", 3), (1, "rare", 4)]
    table = KeyedTable(store, "items", ["id"], max_revisions=3)
    table.create(make_dataframe(spark, rows, schema))

    def sum_by_kind(df):
        return df.groupBy("kind").agg(F.sum("amount").alias("amount"))

    for should_refresh in (True, False, True, True, False, False, True):
        ids = rng.sample(range(4), 2)
        new_rows = [
            (key, rng.choice("ab"), rng.randint(1, 9))
            for key in ids
            for _ in range(rng.randint(0, 2))
        ]
        table.replace(
            make_dataframe(spark, zip(ids), "id long"),
            make_dataframe(spark, new_rows, schema),
        )
        rows = [row for row in rows if row[0] not in ids] + new_rows
        if should_refresh:
            expected_df = make_dataframe(spark, rows, schema)
            assert to_sorted_tuples(table.read()) == to_sorted_tuples(expected_df)
            assert to_sorted_tuples(
                table.refresh_totals("totals", sum_by_kind, ["kind"])
            ) == to_sorted_tuples(sum_by_kind(expected_df))
    assert len(store.current("items").folders) == 2


@pytest.mark.parametrize(
    ("table_rows", "broadcast_bytes", "compacted_at"),
    [(100, 1000, 2), (100, 10_000, 0), (1000, 1000, 0)],
    ids=["many markers", "few enough to broadcast", "few for the table"],
)
def test_keyed_table_compaction_is_triggered_by_tombstone_volume(
    spark, store, table_rows, broadcast_bytes, compacted_at
):
    table = KeyedTable(store, "items", ["id"])
    table.create(spark.range(table_rows))
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: str(broadcast_bytes)}):
        for start, end in ((0, 20), (20, 40), (40, 40), (40, 41)):
            table.replace(spark.range(start, end), spark.range(0))
    assert table.notes["compacted_at"] == compacted_at
    assert sorted(row.id for row in table.read().collect()) == list(
        range(41, table_rows)
    )


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    node_row_count = shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    return node_row_count + sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )


def test_unchanged_rows_are_not_shuffled_when_tombstones_exceed_broadcast_limit(
    spark, store
):
    def count_by_kind(df):
        return df.groupBy("kind").count()

    table = KeyedTable(store, "items", ["id"])
    table.create(
        spark.range(20_000).selectExpr(
            "if(id < 18000, id, NULL) AS id", "'old' AS kind"
        )
    )
    table.refresh_totals("totals", count_by_kind, ["kind"])
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: "4000"}):
        table.replace(
            spark.range(500), spark.range(200).selectExpr("id", "'new' AS kind")
        )
        table.replace(
            spark.range(150, 250),
            spark.range(240, 250).selectExpr("id", "'newer' AS kind"),
        )
        items_df = table.read()
        totals_df = table.refresh_totals("totals", count_by_kind, ["kind"])
    expected_keys_by_kind = (
        ("new", range(150)),
        ("newer", range(240, 250)),
        ("old", range(500, 18_000)),
        ("old", [None] * 2000),
    )
    assert to_sorted_tuples(items_df) == [
        (key, kind) for kind, keys in expected_keys_by_kind for key in keys
    ]
    assert to_sorted_tuples(totals_df) == [("new", 150), ("newer", 10), ("old", 19_500)]
    assert 0 < count_shuffled_rows(items_df._jdf.queryExecution().executedPlan()) < 2000


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_scratch_folder_uses_configured_checkpoint_dir():
    session = Mock(
        **{
            "conf.get.return_value": "hdfs:///shared/",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    assert scratch_folder(session, "tables").startswith("hdfs:///shared/tables-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")
