"""Scalability tests: tables that grow with the data are not broadcast, and shuffles and writes are minimized."""

import gzip

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, sequence

from clutchwork.dataset import LARGE_LOG_BYTES_KEY, StudyData
from clutchwork.models.detection import count_sighting_opportunities
from clutchwork.models.model_check import fate_model_check
from clutchwork.operators.audit import drop_censored
from clutchwork.operators.census import estimate_abundance
from clutchwork.operators.changes import apply_changes
from clutchwork.operators.joins import lookup_join, match
from clutchwork.operators.screening import split_by_key_filter, prefiltered_join
from clutchwork.operators.skew import estimate_size_bytes
from clutchwork.operators.spelling import find_closest_spelling
from clutchwork.plans.cleaning import clean_chick_exposure, clean_nest_exposure
from clutchwork.plans.corrections import climate_backfill
from clutchwork.plans.full_run import study_full_run
from clutchwork.plans.impact import matched_control_sites
from clutchwork.schemas import VISIT_LOG
from clutchwork.session import materialize
from clutchwork.sources import keyed_table
from clutchwork.sources.csv_records import merge_multiline_records
from clutchwork.sources.keyed_table import BUCKET_BYTES_CONF, KeyedTable
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_reference_sql,
    write_study,
)

BROADCAST_LIMIT = 20_000


@pytest.fixture
def tight_spark(spark):
    """Return a session with a low auto-broadcast join threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", BROADCAST_LIMIT)
    return session


@pytest.fixture
def thrifty_spark(spark):
    """Return a session that treats every visit log as large."""
    session = spark.newSession()
    session.conf.set(LARGE_LOG_BYTES_KEY, 0)
    return session


def is_gzipped_with_header(table_dir):
    parts = list(table_dir.glob("part-*"))
    return bool(parts) and all(
        b"nest," in gzip.decompress(part.read_bytes()).partition(b"\n")[0]
        for part in parts
    )


def site_years(spark, num_sites, *columns):
    """Materialize 20 years of rows per site, in a file far smaller than their in-memory size."""
    key_exprs = "concat('Site ', id DIV 20) AS site", "int(2000 + id % 20) AS year"
    return materialize(
        spark.range(0, 20 * num_sites, 1, 1).selectExpr(*key_exprs, *columns)
    )


def make_numbered_visits(spark, num_rows=40_000):
    return materialize(
        spark.range(num_rows).selectExpr(
            "id AS seq", "string(nullif(id DIV 4, 0)) AS nest"
        )
    )


def count_shuffled_rows(df):
    """Execute `df` and return the total number of shuffle records written."""

    def sum_shuffle_records(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(plan.plan())
        written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            sum_shuffle_records(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_lookup_small_only_on_disk_is_not_broadcast(tight_spark):
    lookup_df = site_years(tight_spark, 200, "1 AS lights")
    assert estimate_size_bytes(lookup_df) < BROADCAST_LIMIT
    joined_df = lookup_join(
        site_years(tight_spark, 300), lookup_df, ["site", "year"], spread_by=None
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert tuple(joined_df.agg(count("*"), F.sum("lights")).first()) == (6000, 4000)
    assert "Broadcast" in get_physical_plan(
        lookup_join(lookup_df, lookup_df.filter("site = 'Site 1'"), ["site", "year"])
    )


def test_estimate_abundance_does_not_broadcast_counts_or_priors(spark):
    common_exprs = "'PIPL' AS species", "0.5D AS detection"
    counts_df = site_years(spark, 2, *common_exprs, "3 AS nests_seen", "2 AS searches")
    priors_df = site_years(
        spark,
        2,
        *common_exprs,
        "3L AS most_seen",
        "6D AS guess",
        "1D AS shape",
        "0.2D AS rate",
    )
    assert "Broadcast" not in get_physical_plan(
        estimate_abundance(counts_df, priors_df)
    )


def test_exploded_side_is_not_broadcast_when_lookup_is_large(tight_spark):
    points_df = site_years(tight_spark, 1).withColumn(
        "box", explode(sequence(lit(0), lit(999)))
    )
    boxes_df = materialize(
        tight_spark.range(50_000).selectExpr("int(id) AS box", "sqrt(id) AS x")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(points_df, boxes_df, ["box"], "inner", spread_by="site")
    )


def test_matched_control_sites_uses_sort_merge_join(spark, tmp_path):
    ppt_by_site = {"A": 10.0, "B": 11.0, "C": 30.0}
    data_dir = write_study(
        tmp_path,
        study_sites=[(site,) for site in ppt_by_site],
        site_management=[
            {"site": site, "year": 2020, "lights": int(site == "A")}
            for site in ppt_by_site
        ],
        site_climate=[
            {"site": site, "year": 2020, "ppt": ppt, "tmean": 50.0}
            for site, ppt in ppt_by_site.items()
        ],
    )
    pairs_df = matched_control_sites(spark, data_dir)
    assert "SortMergeJoin [treatment" in get_physical_plan(pairs_df)
    assert [row[:3] for row in pairs_df.collect()] == [("lights", "A", "B")]


def test_sighting_opportunities_do_not_broadcast_per_site_tables(spark, odd_dir):
    assert "Broadcast" not in get_physical_plan(
        count_sighting_opportunities(StudyData(spark, odd_dir).visits())
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_prefiltered_join_matches_plain_join(tight_spark, how):
    visits_df = make_numbered_visits(tight_spark, 8000)
    nests_df = materialize(visits_df.filter("seq % 12 = 0").select("nest"))
    assert_same_rows(
        prefiltered_join(visits_df, nests_df, ["nest"], how),
        match(visits_df, nests_df, ["nest"], how),
    )


def test_key_filter_keeps_all_matches_with_few_false_positives(spark):
    visits_df = make_numbered_visits(spark)
    keys_df = spark.range(0, 40_000, 40).selectExpr("int(id) AS seq")
    candidates_df, unmatched_df = split_by_key_filter(visits_df, keys_df, ["seq"])
    assert candidates_df.filter("seq % 40 = 0").count() == 1000
    assert 40_000 - unmatched_df.count() == candidates_df.count() < 3000
    assert split_by_key_filter(visits_df, keys_df.limit(0), ["seq"])[0].isEmpty()


def test_reading_keyed_table_with_deletes_shuffles_few_rows(tight_spark, tmp_path):
    visits_df = make_numbered_visits(tight_spark)
    table = KeyedTable(tight_spark, tmp_path, visits_df.schema, ["seq"])
    table.commit(visits_df)
    table.commit(visits_df.filter("seq % 8 = 0"), removed=lit(True))
    tight_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert table.read().count() == 35_000
    assert count_shuffled_rows(table.read()) < 20_000


def test_large_snapshot_is_partitioned_without_copy_or_shuffle(
    tight_spark, tmp_path, monkeypatch
):
    visits_df = make_numbered_visits(tight_spark, 400)
    written_dfs = []
    real_write = keyed_table.write_parquet
    monkeypatch.setattr(
        keyed_table,
        "write_parquet",
        lambda df, *args: written_dfs.append(df) or real_write(df, *args),
    )
    table = KeyedTable(tight_spark, tmp_path, visits_df.schema, ["seq"], "nest")
    tight_spark.conf.set(BUCKET_BYTES_CONF, 1 << 30)
    table.start(visits_df, size=4 << 30)
    assert written_dfs[
        0
    ].inputFiles() == visits_df.inputFiles() and "Exchange" not in get_physical_plan(
        written_dfs[0]
    )
    assert len(list(tmp_path.glob("*-snapshot/first_hash=*"))) == 4
    assert_same_rows(table.read(), visits_df)


def test_lookup_of_many_nests_shuffles_few_unmatched_rows(crowded_spark, tmp_path):
    visits_df = make_numbered_visits(crowded_spark)
    table = KeyedTable(crowded_spark, tmp_path, visits_df.schema, ["seq"], "nest")
    table.commit(visits_df)
    matched_df = table.rows_with(
        materialize(visits_df.filter("seq % 40 = 0").select("nest"))
    )
    assert count_shuffled_rows(matched_df) < 10_000
    assert_same_rows(matched_df, visits_df.filter("seq % 40 < 4"))


def test_climate_backfill_does_not_recompute_join(spark, odd_dir):
    assert "Join" not in get_physical_plan(climate_backfill(spark, odd_dir))


def test_apply_changes_shuffles_few_unchanged_visits(crowded_spark):
    visits_df = make_numbered_visits(crowded_spark)
    updated_df = apply_changes(
        visits_df,
        materialize(visits_df.filter("seq % 40 = 0").withColumn("deleted", lit(True))),
    )
    assert count_shuffled_rows(updated_df) < 10_000
    assert updated_df.count() == 39_000


def test_input_partition_size_is_bounded_for_large_log(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    log_df = (
        session.range(0, 320_000, 1, 8)
        .selectExpr("id AS seq", "sha2(string(id), 512) AS notes")
        .to(VISIT_LOG)
    )
    log_df.write.parquet(str(tmp_path / "nest_visits.parquet"))
    assert StudyData(session, tmp_path).log.rdd.getNumPartitions() >= 3


def test_shuffle_partition_size_is_bounded(spark, empty_dir):
    session = StudyData(spark.newSession(), empty_dir).spark
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    df = (
        session.range(320_000)
        .selectExpr("sha2(string(id), 512) AS nest")
        .repartition("nest")
    )
    assert df.rdd.getNumPartitions() >= 3


def test_drop_censored_shuffles_few_uncensored_nests_when_materialized(spark):
    fate_columns = {name: lit(0) for name in "pawfu"} | {
        "s": expr("if(seq % 80 < 4, NULL, int(seq % 4 = 3))")
    }
    exposure_df = make_numbered_visits(spark, 8000).withColumns(
        fate_columns | {"visit_date": expr("DATE '2020-06-01'")}
    )
    cleaned_df = drop_censored(exposure_df, store=materialize)
    assert count_shuffled_rows(cleaned_df) < 1500
    assert_same_rows(cleaned_df, exposure_df.filter("seq % 80 >= 4"))


def test_chick_tables_are_gzipped_for_large_log(thrifty_spark, odd_dir, tmp_path):
    cleaned_df = clean_chick_exposure(thrifty_spark, odd_dir, tmp_path)
    assert_same_rows(cleaned_df, run_reference_sql("clean_chick_exposure", odd_dir))
    assert all(
        is_gzipped_with_header(tmp_path / name)
        for name in ("chick_exposure", "clean_chick_exposure")
    )


def test_model_check_aggregates_intervals_before_exploding_causes(spark, odd_dir):
    plan = get_physical_plan(fate_model_check(spark, odd_dir))
    assert plan.rindex("Generate") < plan.index("HashAggregate")


def test_spelling_patterns_are_not_broadcast(spark):
    names_df = materialize(site_years(spark, 5).select("site").distinct())
    assert "Broadcast" not in get_physical_plan(
        find_closest_spelling(names_df, names_df, "site")
    )


def test_single_line_records_are_not_shuffled(crowded_spark):
    text = expr(
        """CASE id % 100 WHEN 0 THEN 'a,"two' WHEN 1 THEN 'lines"' ELSE 'a,b' END"""
    ).alias("line_text")
    lines_df = (
        crowded_spark.range(10_000)
        .select("id", text)
        .selectExpr("'f' file", "id line_no", "id seq", "line_text")
    )
    records_df = merge_multiline_records(
        materialize(lines_df), 2, None, False, materialize
    )
    assert count_shuffled_rows(records_df) < 3000
    assert records_df.count() == 9900
