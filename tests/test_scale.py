"""Tests for the physical plan properties that determine whether a job scales on a cluster."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, make_dt_interval, spark_partition_id

from ratoon.farm import queries as farm
from ratoon.farm import reports
from ratoon.feeds import weighbridge
from ratoon.lake import queries as lake_queries
from ratoon.lake.export import query_lake
from ratoon.lake.orders import build_order_schema
from ratoon.lake.records import with_parsed_fields
from ratoon.operators.intervals import overlapping_pairs
from ratoon.operators.joins import (
    PairDetails,
    join_groups,
    salted_join,
    filter_to_key_range,
)
from ratoon.operators.sizing import broadcast_if_small
from ratoon.payroll.contributions import details_for_periods
from ratoon.sources.layouts import SharedWork
from ratoon.sources.tables import ParquetFolder
from ratoon.workspace import materialize, get_checkpoint_dir
from tests.support import (
    TABLES,
    get_executed_plan,
    make_records,
    collect_rows,
    settings,
    write_rows,
)

# Simulate large inputs: disable automatic broadcast joins and lower the skew threshold to one kilobyte.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_physical_plan(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def hot_rows(spark):
    return spark.range(60_000, numPartitions=8).select(
        "id", expr("if(id % 3 = 0, 0, id)").alias("key")
    )


@pytest.mark.parametrize(
    "query",
    [
        farm.work_order_completion,
        farm.entry_progress,
        farm.entry_monitoring,
        farm.overlapping_orders,
    ],
)
def test_reports_use_only_equi_joins_and_no_python_udfs(spark, untidy, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_physical_plan(query(spark, untidy))
    )


def test_key_range_filter_is_pushed_down_to_scan(spark, untidy):
    entries_df = ParquetFolder(spark, untidy)["cell_entries"]
    assert "GreaterThanOrEqual(id,5), LessThanOrEqual(id,8)" in get_physical_plan(
        filter_to_key_range(entries_df, spark.range(5, 9), "id")
    )
    assert filter_to_key_range(entries_df, spark.range(0), "id").isEmpty()


def test_scan_skips_other_months_despite_orphaned_report_ids(spark, tmp_path):
    bpjs_reports = make_records(
        "id kind periode",
        *((month, "bpjs_report", f"2023-{month}") for month in (10, 11, 12)),
    )
    write_rows(tmp_path / "lookups.parquet", "lookups", bpjs_reports)
    for month in (10, 11, 12):
        details = make_records("bpjs_report_id", (month,), (month,), (None,), (999,))
        write_rows(
            tmp_path / f"bpjs_report_details.parquet/{month}.parquet",
            "bpjs_report_details",
            details,
        )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        december_df = details_for_periods(
            ParquetFolder(spark, str(tmp_path)), ["2023-12"]
        )
        assert [row.bpjs_report_id for row in december_df.collect()] == [12, 12]
    scan = december_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 4


@pytest.mark.parametrize("keys", [[], [None], [5, None, 5, 8], [2, 3, 4, 5, 9]])
def test_key_range_filter_preserves_all_join_matches(spark, keys):
    history_df = spark.createDataFrame(
        [(key,) for key in [*range(10), 5, None]], "id long"
    )
    recent_df = spark.createDataFrame([(key,) for key in keys], "id long")
    filtered_df = filter_to_key_range(history_df, recent_df, "id", list_up_to=3)
    assert collect_rows(filtered_df.join(recent_df, "id")) == collect_rows(
        history_df.join(recent_df, "id")
    )


def test_lake_query_prunes_date_partitions(spark, lake):
    lake.table("fieldwork", "farm", "things").land(spark.range(1), date(2024, 1, 1))
    sql = "SELECT id FROM farm_things WHERE extract_date = '2024-01-02'"
    plan = get_physical_plan(
        query_lake(spark, lake.database, sql, fields={"farm_things": "id bigint"})
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2024-01-02", plan)


def test_parsing_is_not_repeated_downstream(spark, untidy):
    parsed_df = with_parsed_fields(
        ParquetFolder(spark, untidy)["lake_snapshots"], build_order_schema("status")
    )
    plan_lines = get_physical_plan(
        parsed_df.where("id > 0 AND status = 1")
    ).splitlines()
    assert sum("from_json" in line for line in plan_lines) == 1
    tickets_df = weighbridge.parse_ticket_elements(
        ParquetFolder(spark, untidy)["api_exchanges"]
    )
    assert get_physical_plan(tickets_df).count("ArrowEvalPython") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, untidy):
    assert re.search(
        "WindowGroupLimit.*Partial", get_physical_plan(farm.top_overruns(spark, untidy))
    )


def test_join_groups_splits_skewed_partitions(spark, hot_rows):
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = join_groups(hot_rows, hot_rows.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max("id"), F.max("count")).where("key < 9")
        )


def test_monitoring_report_handles_skewed_order_entry_and_cell_keys(
    spark, untidy, hot_rows
):
    source = ParquetFolder(spark, untidy)
    tables = {name: source[name] for name in TABLES}
    report_row = reports.entry_monitoring(tables).first()
    template = (
        tables["work_order_view"]
        .where(col("id_lanc") == report_row.entry_id)
        .dropna()
        .first()
    )
    # A third of the rows share all their join keys; the rest differ in every key except the operation.
    tables["work_order_view"] = hot_rows.select(
        *(
            (col("key") + template[join_key]).alias(join_key)
            for join_key in ("id", "id_lanc", "id_cell_lanc")
        ),
        lit(template.id_operacao_lanc).alias("id_operacao_lanc"),
        col("id").cast("decimal(18,4)").alias("area_cell_lanc"),
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            get_executed_plan(reports.entry_monitoring(tables)).count("Join(skew=true)")
            == 4
        )


def get_shuffled_columns(df):
    """Return the set of column names in each shuffle when only lookup tables are broadcast."""
    with settings(
        df.sparkSession, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        nodes, shuffles = [df._jdf.queryExecution().executedPlan()], []
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            shuffles.append(set(node.schema().fieldNames()))
    return shuffles


@pytest.mark.parametrize("first_crop_only", [False, True])
def test_monitoring_report_does_not_shuffle_name_columns_with_view_rows(
    spark, untidy, first_crop_only
):
    name_columns = set(
        "work_order_type production_unit project period team operation region farm block paddock".split()
    )
    report_df = reports.entry_monitoring(
        ParquetFolder(spark, untidy), first_crop_only=first_crop_only
    )
    shuffles = [
        columns
        for columns in get_shuffled_columns(report_df)
        if "entry_area" in columns
    ]
    assert shuffles and not any(columns & name_columns for columns in shuffles)


def test_progress_report_does_not_shuffle_entries_per_operation(spark, untidy):
    shuffles = [
        columns
        for columns in get_shuffled_columns(farm.entry_progress(spark, untidy))
        if "entry_code" in columns
    ]
    assert shuffles and not any("process_id" in columns for columns in shuffles)


def test_progress_report_shuffles_plan_with_headers_once_and_never_joined_pairs(
    spark, untidy
):
    shuffles = [
        columns
        for columns in get_shuffled_columns(farm.entry_progress(spark, untidy))
        if "planned_area" in columns
    ]
    assert [
        sum(name in columns for columns in shuffles)
        for name in ("entry_code", "wo_code")
    ] == [0, 1]


def count_rows_per_partition(df):
    return dict(df.groupBy(spark_partition_id()).count().collect()).values()


@pytest.mark.parametrize(
    ("height", "width"), [(1_000_000, 1), (1, 1_000_000), (2000, 500)]
)
def test_salted_join_balances_partitions_with_skew_on_either_side(spark, height, width):
    left_df, right_df = (
        spark.range(size).withColumn("key", col("id") % 1) for size in (height, width)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        partition_sizes = count_rows_per_partition(
            salted_join(left_df, right_df.withColumnRenamed("id", "partner"), ["key"])
        )
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 100_000


@pytest.mark.parametrize(
    ("keys", "height", "width"),
    [(1, 10_000, 1), (1, 1, 10_000), (1, 100, 100), (2000, 5, 5)],
)
def test_salted_join_with_details_balances_partitions_for_hot_key_and_many_keys(
    spark, keys, height, width
):
    left_df = spark.range(keys * height).selectExpr(
        f"id % {keys} AS key", "id AS entry"
    )
    right_df = spark.range(keys * width).selectExpr(f"id % {keys} AS key", "id AS cell")
    details = PairDetails(
        left_df.join(right_df, "key").withColumn("area", lit(1)), "entry", "cell"
    )
    partition_sizes = count_rows_per_partition(
        salted_join(left_df, right_df, ["key"], details=details, pairs_per_block=400)
    )
    assert sum(partition_sizes) == keys * height * width and max(partition_sizes) < 2500


def test_overlapping_pairs_balances_partitions_for_open_intervals_in_one_bucket(spark):
    end = expr("timestamp_ntz '2024-01-15'")
    intervals_df = spark.range(2000).withColumns(
        {"key": lit(1), "start": end - make_dt_interval(mins="id"), "end": end}
    )
    intervals_df = intervals_df.withColumn("start", expr("start - interval 90 days"))
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        partition_sizes = count_rows_per_partition(
            overlapping_pairs(intervals_df, ["key"])
        )
    assert sum(partition_sizes) == 1_999_000 and max(partition_sizes) < 199_900


def test_progress_report_does_not_rescan_work_order_view(spark, untidy):
    assert not any(
        "work_order_view" in file
        for file in farm.entry_progress(spark, untidy).inputFiles()
    )


def test_reports_share_materialized_plan_rows_and_locations(spark, untidy):
    tables = ParquetFolder(spark, untidy)
    cached_tables, input_dirs = SharedWork(tables), set()
    for report in (
        reports.work_order_completion,
        reports.entry_progress,
        reports.entry_monitoring,
    ):
        report_df = report(cached_tables)
        assert collect_rows(report_df) == collect_rows(report(tables))
        assert not any("locations" in file for file in report_df.inputFiles())
        input_dirs |= {file.split("/")[-2] for file in report_df.inputFiles()}
    assert [
        sum(input_dir.startswith(name) for input_dir in input_dirs)
        for name in ("plan_rows", "places")
    ] == [1, 1]


def test_reports_reuse_materialized_order_lookups_and_sizes(spark, untidy):
    def count_scans(report, *sources):
        scans = [
            line
            for line in get_physical_plan(report(cached_tables)).splitlines()
            if "FileScan" in line
        ]
        return [sum(source in scan for scan in scans) for source in sources]

    cached_tables = SharedWork(ParquetFolder(spark, untidy))
    type_filter = "EqualTo(kind,work_order_type)"
    assert count_scans(
        reports.work_order_completion, "/covered_orders_", type_filter, "/plan_rows_"
    ) == [1, 0, 1]
    assert count_scans(reports.entry_progress, "/covered_orders_", type_filter) == [
        1,
        0,
    ]
    # The monitoring report still joins the lookup names after its last shuffle.
    assert count_scans(reports.entry_monitoring, "/covered_orders_", type_filter) == [
        1,
        1,
    ]


def test_materialized_orders_with_name_columns_are_not_broadcast(spark, untidy):
    plan = get_physical_plan(
        reports.work_order_completion(SharedWork(ParquetFolder(spark, untidy)))
    )
    exchanges = re.findall(r"\w*Exchange", plan.partition("/covered_orders_")[0])
    assert exchanges[-1] == "Exchange"


def test_filtered_report_does_not_affect_cached_plan_rows(spark, untidy):
    tables = ParquetFolder(spark, untidy)
    cached_tables = SharedWork(tables)
    filtered_count = reports.work_order_completion(cached_tables, status="Open").count()
    assert (
        0
        < filtered_count
        < reports.work_order_completion(cached_tables).count()
        == reports.work_order_completion(tables).count()
    )


def test_order_filter_semi_joins_view_and_entries_before_aggregation(spark, untidy):
    plan = (
        farm.work_order_completion_filtered(spark, untidy)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    for column in ("id_cell_os", "execution_date"):
        parent_operators = re.findall(
            rf"(Join \w+|Aggregate)(?:(?!Join|Aggregate)[\s\S])*?Relation \[[^\]]*{column}",
            plan,
        )
        assert parent_operators and set(parent_operators) == {"Join LeftSemi"}


def test_json_is_shuffled_only_for_conflicting_versions(spark, untidy):
    plan = get_physical_plan(lake_queries.lake_status_transitions(spark, untidy))
    main_plan, _, conflicts_plan = plan.partition("SortAggregate")
    assert "record_versions" in main_plan and "json_field" not in main_plan
    assert "BroadcastHashJoin" in conflicts_plan and "from_json" not in conflicts_plan


def test_broadcast_requires_known_size_below_threshold(spark, untidy):
    lookups_df = ParquetFolder(spark, untidy)["lookups"]
    assert broadcast_if_small(lookups_df) is not lookups_df
    assert broadcast_if_small(lookups_df, max_bytes=100) is lookups_df
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
    assert broadcast_if_small(unknown_size_df) is unknown_size_df


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
