"""Tests for input tables, result tables, the journal and scratch storage."""

from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from standin.inputs import Inputs
from standin.plans import preparation
from standin.sources import csv, scratch
from standin.sources.schemas import SchemaError, empty
from standin.sources.tables import Table
from standin.workspace import BY_SCENARIO_AND_PERIOD, Workspace
from tests.odd_panel import NAMES
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_df,
    collect_sorted_tuples,
    write_inputs,
)

JUNE, JULY = date(2017, 6, 1), date(2017, 7, 1)
SCHEMA = "scenario string, period date, id bigint, units double"
KEY_COLUMNS = ("scenario", "period", "id")


@pytest.fixture
def table(spark, tmp_path):
    df = make_df(
        spark,
        SCHEMA,
        [
            ("a", JUNE, 1, 1.0),
            ("a", JUNE, 2, 2.0),
            ("a", JULY, 1, 3.0),
            ("A", JUNE, 1, 4.0),
        ],
    )
    partitioned_table = Workspace(spark, tmp_path).table(
        "t", df, BY_SCENARIO_AND_PERIOD
    )
    partitioned_table.overwrite(df)
    return partitioned_table


def test_replace_overwrites_only_partitions_in_input(spark, table, tmp_path):
    initial_files = list_data_files(tmp_path)
    table.replace(make_df(spark, SCHEMA, [("a", JUNE, 9, 9.0)]))
    assert collect_sorted_tuples(table.read(), "units") == [(3,), (4,), (9,)]
    assert len(initial_files - list_data_files(tmp_path)) == 1


def test_replace_clears_covered_partitions_without_new_rows(spark, table):
    table.replace(
        make_df(spark, SCHEMA, [("a", JUNE, 9, 9.0)]),
        covering=[("a", JUNE), ("a", JULY), ("b", JULY)],
    )
    assert collect_sorted_tuples(table.read(), "units") == [(4,), (9,)]


def test_append_new_is_idempotent_and_preserves_existing_rows(spark, table):
    for _ in range(2):
        table.append_new(
            make_df(spark, SCHEMA, [("a", JUNE, 1, 99.0), ("a", JUNE, 3, 5.0)]),
            KEY_COLUMNS,
        )
    assert collect_sorted_tuples(table.read([JUNE], "a"), "id", "units") == [
        (1, 1),
        (2, 2),
        (3, 5),
    ]


def test_merge_interrupted_during_file_swap_recovers_without_data_loss(
    spark, table, monkeypatch
):
    original_replace = Table.replace

    def upsert(existing_df, updates_df):
        return existing_df.join(updates_df, list(KEY_COLUMNS), "left_anti").unionByName(
            updates_df
        )

    def clear_partition_and_fail(self, df, covering):
        original_replace(self, empty(spark, self.schema), covering=[("a", JUNE)])
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Table, "replace", clear_partition_and_fail)
        table.merge(make_df(spark, SCHEMA, [("a", JUNE, 1, 10.0)]), upsert)
    table.merge(make_df(spark, SCHEMA, [("a", JUNE, 3, 30.0)]), upsert)
    assert collect_sorted_tuples(
        table.read_partitions([("a", JUNE)]), "id", "units"
    ) == [(1, 10), (2, 2), (3, 30)]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_scenario_names_round_trip_as_partition_values(spark, tmp_path, file_format):
    names = [name for name in NAMES if name is not None] + [
        "007",
        "7",
        "../up",
        "a=b/c",
        "\U0001f48a",
        "Plain",
    ]
    df = make_df(
        spark, SCHEMA, [(name, JUNE, index, None) for index, name in enumerate(names)]
    )
    partitioned_table = Workspace(spark, tmp_path).table(
        "t", df, BY_SCENARIO_AND_PERIOD, file_format=file_format
    )
    partitioned_table.overwrite(df)
    assert_same_rows(
        partitioned_table.read_partitions((name, JUNE) for name in names), df
    )


@pytest.mark.parametrize("header", [True, False])
def test_special_characters_round_trip_through_csv(spark, tmp_path, header):
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in product('a \r\n",\\#\x00', repeat=length)
        ),
    ]
    df = make_df(
        spark,
        "text string, id bigint",
        [(text, index) for index, text in enumerate(texts)],
    )
    df.repartition(20).write.options(**csv.write_options(header)).csv(
        str(tmp_path / "files")
    )
    read_csv = csv.read_headed if header else csv.read_headerless
    assert_same_rows(
        read_csv(spark, str(tmp_path / "files"), dict(df.dtypes)).drop(
            csv.MALFORMED_LINE_COLUMN
        ),
        df,
    )


def test_journal_reruns_only_incomplete_or_changed_steps(spark, tmp_path):
    journal = Workspace(spark, tmp_path).journal
    calls = []

    def run_step():
        calls.append(None)
        return {"call": len(calls)}

    assert (
        journal.given("x").step("step", run_step)
        == journal.given("x").step("step", run_step)
        == {"call": 1}
    )
    with pytest.raises(ZeroDivisionError):
        journal.given("y").step("step", lambda: 1 / 0)
    assert journal.given("x").step("step", run_step) == {"call": 2}


def test_scratch_uses_configured_directory_and_cleans_up_only_scoped_tables(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path))
    scratch.materialize(session.range(3), "kept")
    initial_files = list_data_files(tmp_path)
    with scratch.scratch_scope(session):
        scratch.materialize(session.range(3), "passing")
        assert list_data_files(tmp_path) > initial_files
    assert list_data_files(tmp_path) == initial_files != set()


def test_cluster_requires_shared_checkpoint_directory():
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch._fallback_folder(
            SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        )


@pytest.mark.parametrize(
    ("change", "fault"),
    [
        (lambda df: df.drop("units"), "units is absent"),
        (
            lambda df: df.withColumn("report_year", df.report_year.cast("string")),
            "report_year is string",
        ),
    ],
)
def test_rejects_inputs_with_invalid_schema(spark, example_data, change, fault):
    inputs = Inputs(spark, example_data)
    with pytest.raises(SchemaError, match=fault):
        preparation.validate_reports(
            spark, inputs.replacing(unit_reports=change(inputs.table("unit_reports")))
        )


def test_loads_csv_inputs_without_optional_cluster_maps(spark, odd_data, tmp_path):
    for name in ("unit_reports", "supplier_cutoffs", "product_info", "region_clusters"):
        Inputs(spark, odd_data).table(name).write.options(**csv.write_options()).csv(
            str(tmp_path / f"{name}.csv")
        )
    expected_df = preparation.load_inputs(spark, odd_data).drop(
        "product_group", "category_group"
    )
    assert_same_rows(preparation.load_inputs(spark, tmp_path), expected_df)


def test_fingerprint_detects_changes_in_files_and_dataframes(spark, tmp_path):
    def fingerprint_files(*cutoffs):
        return Inputs(
            spark, write_inputs(Path(tmp_path), supplier_cutoffs=cutoffs)
        ).fingerprint("supplier_cutoffs")

    def fingerprint_dataframe(*cutoffs):
        df = make_df(
            spark, "supplier_id bigint, cutoff_year int, cutoff_month int", cutoffs
        )
        return Inputs(spark, supplier_cutoffs=df).fingerprint("supplier_cutoffs")

    first, second = (1, 2017, 6), (2, 2017, 9)
    assert (
        fingerprint_files(first)
        == Inputs(spark, tmp_path).fingerprint("supplier_cutoffs")
        != fingerprint_files(first, second)
    )
    assert (
        fingerprint_dataframe(first, second)
        == fingerprint_dataframe(second, first)
        != fingerprint_dataframe(first, second, second, second)
    )
