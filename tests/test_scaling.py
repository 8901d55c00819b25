"""Properties of plans and operators that matter only once the data is large."""

import random
import re
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from standin import feature_store
from standin.inputs import Inputs
from standin.operators import joins, partitions
from standin.operators.bloom import might_contain
from standin.operators.evaluation import with_actuals
from standin.operators.features import feature_rows
from standin.operators.growth import winsorize
from standin.operators.joins import join_lookup, fits_one_task
from standin.operators.levels import REGION
from standin.operators.panel import REGIONAL_SERIES_KEYS
from standin.operators.ranking import with_position
from standin.plans import features, growth, panel
from standin.plans.defaults import ANCHORS, QUARTERLY
from standin.sources.scratch import materialize
from standin.sources.tables import Table
from tests.support import assert_same_rows, make_df, settings, collect_sorted_tuples


def get_query_plan(rows) -> str:
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def get_shuffle_row_counts(node) -> list[int]:
    """The rows that each shuffle of an executed plan wrote."""
    own = (
        [node.metrics().apply("shuffleRecordsWritten").value()]
        if node.nodeName() == "Exchange"
        else []
    )
    children = (node.children().apply(index) for index in range(node.children().size()))
    return own + [
        count for child in children for count in get_shuffle_row_counts(child)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_a_salted_join_equals_the_plain_one(large_scale_spark, how):
    rows = make_df(
        large_scale_spark,
        "supplier_id bigint, product_id bigint",
        [(key, n) for key in (1, 1, 2, 3, None) for n in range(40)],
    )
    lookup = make_df(
        large_scale_spark,
        "supplier_id bigint, tag string",
        [(1, "a"), (2, "b"), (2, "c"), (None, "d")],
    )
    joined = join_lookup(rows, lookup, ["supplier_id"], how)
    assert "Broadcast" not in get_query_plan(joined)
    assert_same_rows(joined, rows.join(lookup, "supplier_id", how))


def test_only_a_lookup_within_the_threshold_is_broadcast(spark):
    rows = spark.range(100).toDF("supplier_id")
    lookup = materialize(spark.range(20_000).toDF("supplier_id"), "lookup")
    assert "BroadcastHashJoin" in get_query_plan(
        join_lookup(rows, lookup, ["supplier_id"])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}):
        assert "Broadcast" not in get_query_plan(
            join_lookup(rows, lookup, ["supplier_id"])
        )


def test_the_salted_copies_of_a_wide_lookup_are_not_broadcast_when_few_of_its_columns_are_used(
    spark,
):
    rows = spark.range(1_000_000).toDF("product_id")
    wide = spark.range(20_000).selectExpr(
        "id AS product_id", "id % 7 AS kind", "sha2(string(id), 256) AS name"
    )
    lookup = materialize(wide, "lookup")
    stored_bytes = sum(
        Path(urlparse(name).path).stat().st_size for name in lookup.inputFiles()
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(stored_bytes - 1)}
    ):
        plan = get_query_plan(join_lookup(rows, lookup, ["product_id"]).select("kind"))
    assert "_salt" in plan and "Broadcast" not in plan


def test_a_small_file_that_unpacks_into_many_rows_is_not_small(spark):
    constant = materialize(
        spark.range(0, 2_000_000, numPartitions=1).select(F.lit(1).alias("key")),
        "constant",
    )
    stored_bytes = Path(urlparse(constant.inputFiles()[0]).path).stat().st_size
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(2 * stored_bytes)}
    ):
        assert not fits_one_task(constant)
        assert fits_one_task(constant.distinct())


def test_identical_rows_of_a_hot_key_are_spread_over_tasks(large_scale_spark):
    copies = large_scale_spark.range(0, 64_000, numPartitions=64).select(
        F.lit(1).cast("long").alias("supplier_id")
    )
    lookup = (
        large_scale_spark.range(5)
        .toDF("supplier_id")
        .withColumn("tag", F.col("supplier_id"))
    )
    with settings(large_scale_spark, {"spark.sql.adaptive.enabled": "false"}):
        per_task = (
            join_lookup(copies, lookup, ["supplier_id"])
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(row["count"] for row in per_task) == 64_000
    assert max(row["count"] for row in per_task) < 64_000 / 3


def test_counted_keys_are_salted_only_if_they_are_hot(large_scale_spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 100)
    rows = large_scale_spark.range(6000).selectExpr(
        "IF(id < 4000, 1, id) AS supplier_id", "id AS product_id"
    )
    lookup = large_scale_spark.range(5000).selectExpr("id AS supplier_id", "-id AS tag")
    joined = join_lookup(
        rows, lookup, ["supplier_id"], key_counts=rows.groupBy("supplier_id").count()
    )
    assert_same_rows(joined, rows.join(lookup, "supplier_id", "left"))
    with settings(large_scale_spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max(
                row["count"]
                for row in joined.groupBy(F.spark_partition_id()).count().collect()
            )
            < 2000
        )
    evenly = lookup.groupBy("supplier_id").count()
    assert "_salt" not in get_query_plan(
        join_lookup(rows, lookup, ["supplier_id"], key_counts=evenly)
    )


def test_a_bloom_filter_passes_all_its_keys_and_few_others(large_scale_spark):
    members = materialize(
        large_scale_spark.range(0, 200_000, 10).toDF("supplier_id"), "members"
    )
    passed = (
        large_scale_spark.range(200_000)
        .toDF("supplier_id")
        .where(might_contain(members, "supplier_id"))
    )
    by_kind = dict(passed.groupBy(F.col("supplier_id") % 10 == 0).count().collect())
    assert by_kind[True] == 20_000 and by_kind[False] < 180_000 / 100


@pytest.mark.parametrize("hot_rows", [10**9, 3000])
def test_a_large_roster_meets_only_its_members_sums_and_salts_only_hot_suppliers(
    spark, large_scale_spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", hot_rows)

    def pooled(session):
        # Supplier 1 has a third of the rows, 2 to 11 are constant too, and all others sell in a single month.
        reports = session.range(0, 36_000, numPartitions=1).selectExpr(
            "CASE WHEN id < 12000 THEN 1 WHEN id < 24000 THEN 2 + id % 10 ELSE id END AS supplier_id",
            "1 + id div 40 % 5 AS product_id",
            "IF(id div 10 % 4 < 2, 2016, 2017) AS report_year",
            "array(9, 12, 3, 6)[int(id div 10 % 4)] AS report_month",
            "1D AS units",
        )
        cutoffs = make_df(
            session,
            "supplier_id bigint, cutoff_year int, cutoff_month int",
            [(2, 2017, 6)],
        )
        return panel.build_panel(
            session, Inputs(session, unit_reports=reports, supplier_cutoffs=cutoffs)
        )

    with settings(large_scale_spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = pooled(large_scale_spark)
        assert collect_sorted_tuples(rows) == collect_sorted_tuples(pooled(spark))
    shuffled = sorted(get_shuffle_row_counts(rows._jdf.queryExecution().executedPlan()))
    member_sums, strangers = 11 * 5 * 4, 12_000
    assert member_sums <= shuffled[-1] < member_sums + strangers / 20
    assert shuffled[0] == 11 + (3 if hot_rows == 3000 else 0)


def test_series_pass_through_three_joins_when_nothing_can_be_broadcast(
    large_scale_spark, example_data, monkeypatch
):
    plans = []

    def recording(*arguments):
        rows = feature_rows(*arguments)
        plans.append(get_query_plan(rows))
        return rows

    monkeypatch.setattr(feature_store, "feature_rows", recording)
    features.scoring_features(large_scale_spark, example_data)
    assert len(re.findall(r"\) \w+Join", plans[0])) == 3
    assert plans[0].count(") Exchange") == 6


def test_wide_feature_rows_of_many_periods_are_written_without_a_shuffle(
    spark, example_data, monkeypatch
):
    plans, writer_of = [], Table._writer

    def recording(table, *arguments, **options):
        writer = writer_of(table, *arguments, **options)
        if table.path.endswith(feature_store.TRAINING):
            plans.append(get_query_plan(writer._df))
        return writer

    monkeypatch.setattr(Table, "_writer", recording)
    features.monthly_feature_backfill(spark, example_data, anchors=ANCHORS)
    assert len(plans) == 1 and "REBALANCE" not in plans[0]


def test_months_before_the_first_cutoff_bypass_the_join_and_lose_nothing(
    spark, large_scale_spark, example_data
):
    for span in (
        None,
        (date(2016, 12, 1), date(2017, 3, 1)),
        (date(2017, 6, 1), date(2017, 9, 1)),
    ):
        assert_same_rows(
            *(
                Inputs(session, example_data).observed(span)
                for session in (large_scale_spark, spark)
            )
        )


def test_positions_from_sorted_blocks_are_exact(large_scale_spark):
    values = random.Random(1).sample(range(10**6), 3000)
    rows = make_df(
        large_scale_spark,
        "part int, value bigint",
        [(int(value % 5 == 0), value) for value in values],
    )
    with settings(
        large_scale_spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = collect_sorted_tuples(with_position(rows, ["value"], ["part"]))
    for part in (0, 1):
        positions = [position for group, _, position in numbered if group == part]
        assert positions == list(range(len(positions)))
    assert len(numbered) == len(values)


def test_clipping_rounds_both_positions_toward_the_middle(spark):
    rows = [
        (size, region, float(region))
        for size in (1, 2, 5, 11)
        for region in range(1, size + 1)
    ] + [(5, 99, None)]
    clipped = winsorize(
        make_df(spark, "anchor int, region_id bigint, growth double", rows), REGION
    )
    assert collect_sorted_tuples(
        clipped.select("anchor", "low", "high").distinct()
    ) == [(1, 1, 1), (2, 2, 1), (5, 2, 4), (11, 2, 10)]
    values = collect_sorted_tuples(clipped.where("anchor IN (2, 5)"), "clipped_growth")
    assert [value for (value,) in values] == [None, 1, 1, 2, 2, 3, 4, 4]


def test_scans_skip_years_and_columns_that_are_not_needed(spark, odd_data):
    plan = get_query_plan(panel.anchor_panel(spark, odd_data, anchors=ANCHORS[-1:]))
    assert "GreaterThanOrEqual(report_year,2017)" in plan
    assert not re.search(r"ReadSchema: .*(received_at|region_id|product_name)", plan)


def max_fixed_shuffle_partitions(rows) -> int:
    """The most tasks of any shuffle that adaptive execution may not merge."""
    return max(
        map(int, re.findall(r", (\d+)\), REPARTITION_BY_NUM", get_query_plan(rows))),
        default=0,
    )


def runs_with_truth(spark, data):
    inputs = Inputs(spark, data)
    return with_actuals(inputs.runs, inputs.sales())


def test_large_regional_sales_are_dealt_once_and_before_they_are_summed(
    spark, odd_data, monkeypatch
):
    def series():
        return panel.build_panel_series(
            Inputs(spark, odd_data), ANCHORS, QUARTERLY, REGIONAL_SERIES_KEYS
        )

    wanted = series()
    monkeypatch.setattr(
        partitions,
        "TASK_BYTES",
        Path(odd_data, "unit_reports.parquet").stat().st_size // 10,
    )
    rows = series()
    assert (
        max_fixed_shuffle_partitions(rows) >= 10
        and get_query_plan(rows).count(") Exchange") == 1
    )
    assert_same_rows(rows, wanted)


def test_large_sales_are_scanned_in_small_splits_and_the_session_is_left_alone(
    spark, odd_data, tmp_path, monkeypatch
):
    path = tmp_path / "unit_reports.parquet"
    tasks = 2 * spark.sparkContext.defaultParallelism + 1
    reports = pq.read_table(Path(odd_data, path.name))
    pq.write_table(reports, path, row_group_size=len(reports) // (4 * tasks) + 1)
    wanted = Inputs(spark, tmp_path).sales()
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    monkeypatch.setattr(partitions, "SPLIT_BYTES", path.stat().st_size // tasks)
    rows = Inputs(spark, tmp_path).sales()
    assert rows.rdd.getNumPartitions() >= tasks > wanted.rdd.getNumPartitions()
    assert (
        max(
            collect_sorted_tuples(rows.groupBy(F.spark_partition_id()).count(), "count")
        )[0]
        < wanted.count() / 2
    )
    assert (
        rows.sparkSession is spark
        and spark.conf.get("spark.sql.files.maxPartitionBytes") == split_size
    )
    assert_same_rows(rows, wanted)


@pytest.mark.parametrize(
    "job", [growth.impute_by_growth, panel.series_labels], ids=lambda job: job.__name__
)
def test_reducers_of_large_sales_stay_small_and_the_session_is_left_alone(
    spark, odd_data, monkeypatch, job
):
    names = (partitions.REDUCER_SIZE_SETTING, partitions.REDUCER_COUNT_SETTING)
    used = []
    wanted = job(spark, odd_data)
    own = [spark.conf.get(name) for name in names]
    tasks = 24

    def recording(rows, purpose):
        settings_used = rows._jdf.sparkSession().conf()
        used.append([int(settings_used.get(name)) for name in names])
        return materialize(rows, purpose)

    monkeypatch.setattr(
        partitions,
        "TASK_BYTES",
        Path(odd_data, "unit_reports.parquet").stat().st_size // tasks,
    )
    monkeypatch.setattr(partitions, "materialize", recording)
    rows = job(spark, odd_data)
    ((size, count),) = used
    assert size == partitions.REDUCER_BYTES and count >= tasks
    assert (
        rows.sparkSession is spark and [spark.conf.get(name) for name in names] == own
    )
    assert_same_rows(rows, wanted)


def test_rows_of_unknown_size_are_left_to_spark(spark):
    assert (
        partitions.task_count(
            spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id bigint")
        )
        is None
    )
