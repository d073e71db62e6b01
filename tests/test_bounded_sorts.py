"""Each task sorts a bounded number of visits, even when the log is a single large Parquet row group."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from clutchwork.dataset import StudyData
from clutchwork.models.detection import nests_found
from clutchwork.operators.skew import MAX_SORTED_ROWS_CONF, MIN_HEAVY_ROWS_CONF
from clutchwork.plans import monitoring, survival
from clutchwork.session import materialize
from tests.support import assert_same_rows, get_physical_plan, write_study

VISITS, LIMIT = 6000, 1500


@pytest.fixture(scope="module")
def long_log_dir(tmp_path_factory):
    """Write a synthetic log with six visits per nest, where a third of the nests share a placeholder ID."""

    def make_visit(seq):
        nest_index, visit_index = divmod(seq, 6)
        return {
            "seq": seq,
            "nest": f"I-{nest_index}" if nest_index % 3 else "UNK",
            "species": "PIPL",
            "site": "AB"[nest_index % 2],
            "visit_date": f"2020-06-{1 + nest_index % 7 + 4 * visit_index:02d}",
            "nest_status": "Failed-Flooded" if visit_index == 5 else "Active",
            "chick_status": (
                {4: "Live Chicks", 5: "Fledged"}.get(visit_index)
                if nest_index % 5
                else None
            ),
            "n_15day": 3,
            "n_fledge_age": nest_index % 4,
        }

    return write_study(
        tmp_path_factory.mktemp("long"),
        nest_visits=map(make_visit, range(VISITS)),
        study_sites=["A", "B"],
    )


@pytest.fixture
def cramped_spark(spark):
    """Return a session that limits each task to sorting a quarter of the `long_log_dir` visits."""
    session = spark.newSession()
    session.conf.set(MAX_SORTED_ROWS_CONF, LIMIT)
    session.conf.set(MIN_HEAVY_ROWS_CONF, 100)
    return session


def sorts_scan_output(df):
    """Return whether the plan sorts the output of a scan with no exchange in between."""

    def has_sorted_scan(plan, under_sort):
        name, children = plan.nodeName(), plan.children()
        under_sort = name == "Sort" or (under_sort and not name.endswith("Exchange"))
        child_results = (
            has_sorted_scan(children.apply(i), under_sort)
            for i in range(children.size())
        )
        return (under_sort and name.startswith("Scan")) or any(child_results)

    return has_sorted_scan(df._jdf.queryExecution().executedPlan().initialPlan(), False)


def test_large_row_group_with_skewed_nest_is_repartitioned(cramped_spark, long_log_dir):
    visits_df = StudyData(cramped_spark, long_log_dir).sortable_visits()
    partition_sizes = [
        size for _, size in visits_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == VISITS and max(partition_sizes) <= LIMIT


def test_log_in_small_files_avoids_full_shuffle(cramped_spark, long_log_dir):
    data = StudyData(cramped_spark, long_log_dir)
    cramped_spark.conf.set("spark.sql.files.minPartitionNum", 8)
    partitioned_data = StudyData(
        cramped_spark,
        long_log_dir,
        tables={"nest_visits": materialize(data.log.repartition(8))},
    )
    assert "hashpartitioning" not in get_physical_plan(
        partitioned_data.sortable_visits()
    )


def test_productivity_avoids_sorting_full_row_group(spark, cramped_spark, long_log_dir):
    productivity_df = monitoring.site_year_productivity(cramped_spark, long_log_dir)
    assert not sorts_scan_output(productivity_df)
    assert_same_rows(
        productivity_df, monitoring.site_year_productivity(spark, long_log_dir)
    )


def test_first_sighting_jobs_avoid_sorting_full_row_group(
    spark, cramped_spark, long_log_dir
):
    for job in (
        monitoring.nesting_phenology,
        lambda *args: nests_found(StudyData(*args)),
    ):
        bounded_df = job(cramped_spark, long_log_dir)
        baseline_df = job(spark, long_log_dir)
        assert sorts_scan_output(baseline_df) and not sorts_scan_output(bounded_df)
        assert_same_rows(bounded_df, baseline_df)


def test_bootstrap_avoids_sorting_full_row_group_and_preserves_intervals(
    spark, cramped_spark, long_log_dir, monkeypatch
):
    scan_sort_flags = []
    monkeypatch.setattr(
        survival,
        "materialize",
        lambda df: scan_sort_flags.append(sorts_scan_output(df)) or materialize(df),
    )
    bounded_df, baseline_df = (
        survival.bootstrap_survival_intervals(session, long_log_dir)
        for session in (cramped_spark, spark)
    )
    assert scan_sort_flags == [False, True]
    assert not bounded_df.filter("lower_bound < upper_bound").isEmpty()
    assert_same_rows(bounded_df, baseline_df, tolerance=0)


def shuffled_rows_per_sort(df):
    """Execute `df` and return the mean rows per task for each post-shuffle sort. AQE must be disabled."""

    def iter_sort_sizes(plan, under_sort):
        name, children = plan.nodeName(), plan.children()
        if under_sort and name == "Exchange":
            yield plan.metrics().apply(
                "shuffleRecordsWritten"
            ).value() / plan.numPartitions()
        under_sort = name == "Sort" or (under_sort and not name.endswith("Exchange"))
        for i in range(children.size()):
            yield from iter_sort_sizes(children.apply(i), under_sort)

    df.collect()
    return list(iter_sort_sizes(df._jdf.queryExecution().executedPlan(), False))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_bootstrap_sorts_stay_bounded_with_one_shuffle_partition(
    spark, cramped_spark, long_log_dir, monkeypatch, broadcast_limit
):
    baseline_df = survival.bootstrap_survival_intervals(spark, long_log_dir)
    cramped_spark.conf.set("spark.sql.adaptive.enabled", False)
    cramped_spark.conf.set("spark.sql.shuffle.partitions", 1)
    cramped_spark.conf.set("spark.sql.files.minPartitionNum", 8)
    cramped_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    partitioned_tables = {
        "nest_visits": materialize(
            StudyData(cramped_spark, long_log_dir).log.repartition(8, "seq")
        )
    }
    sort_sizes = []
    monkeypatch.setattr(
        survival, "StudyData", lambda *args: StudyData(*args, tables=partitioned_tables)
    )
    monkeypatch.setattr(
        survival,
        "materialize",
        lambda df: sort_sizes.extend(shuffled_rows_per_sort(df)) or materialize(df),
    )
    assert_same_rows(
        survival.bootstrap_survival_intervals(cramped_spark, long_log_dir),
        baseline_df,
        tolerance=0,
    )
    assert 0 < max(sort_sizes) <= LIMIT


def test_nest_within_shuffle_partition_size_but_over_sort_limit_is_split(
    spark, cramped_spark, long_log_dir
):
    def load_with_null_nest_ids(session):
        data = StudyData(session, long_log_dir)
        return data.replacing(
            nest_visits=data.log.withColumn(
                "nest", when(col("seq") % 20 > 0, col("nest"))
            )
        )

    sort_limit = VISITS // 40
    cramped_spark.conf.set(MAX_SORTED_ROWS_CONF, sort_limit)
    cramped_spark.conf.set(MIN_HEAVY_ROWS_CONF, 20)
    bounded_data = load_with_null_nest_ids(cramped_spark)
    baseline_data = load_with_null_nest_ids(spark)
    partition_sizes = [
        size
        for _, size in bounded_data.sortable_visits()
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == VISITS and max(partition_sizes) <= sort_limit
    assert_same_rows(bounded_data.outcomes(), baseline_data.outcomes())
    assert_same_rows(bounded_data.broods(), baseline_data.broods())
