"""Tests that models send few rows to Python per pass and estimate detection from one row per nest."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np

from clutchwork.models import cells as cells_module
from clutchwork.models import detection
from clutchwork.models.cells import held_cells
from clutchwork.session import cached, materialize
from tests.support import assert_same_rows

VISITS_SCHEMA = "site string, year int, nest string, julian_day int, stage string, nest_status string, chick_status string"


def reference_detection_counts(visits):
    survey_days = defaultdict(set)
    alive_days = defaultdict(set)
    for site, year, nest, day, _, status, _ in visits:
        survey_days[site, year].add(day)
        if status != "Failed-Flooded":
            alive_days[site, year, nest].add(day)
    gaps = [
        (key[:2], *gap, gap[1] == max(days))
        for key, days in alive_days.items()
        for gap in pairwise(sorted(days))
    ]
    gap_lengths = defaultdict(list)
    sightings = Counter()
    opportunities = Counter()
    for (site, _), start, end, _ in gaps:
        gap_lengths[site].append(end - start)
    survey_intervals = {
        site: np.quantile(days, 0.1) for site, days in gap_lengths.items()
    }
    for key, start, end, is_last in gaps:
        num_surveys = sum(start < day <= end for day in survey_days[key])
        sightings[key] += not is_last
        opportunities[key] += (
            max(min(num_surveys, int((end - start) / survey_intervals[key[0]])), 1)
            - is_last
        )
    return [
        {
            "site": key[0],
            "year": key[1],
            "sightings": sightings[key],
            "chances": opportunities[key],
        }
        for key in opportunities
    ]


def test_cells_are_cached_and_read_in_blocks(spark, monkeypatch):
    cached_dfs = []
    monkeypatch.setattr(
        cells_module, "cached", lambda df: cached_dfs.append(df) or cached(df)
    )
    cells_df = spark.range(30_000).selectExpr(
        "string(id % 50) AS site", "int(2010 + id % 3) AS year", "id AS weight"
    )
    with held_cells(cells_df, by_site=True, split_heavy=False) as cells:
        assert cached_dfs[0].count() <= 50
        assert cells.years() == [2010, 2011, 2012]
        assert cells.total(lambda batch: {"weight": batch["weight"].sum()})[
            "weight"
        ] == sum(range(30_000))


def test_sighting_opportunities_match_reference_all_year_without_materializing_visits(
    spark, monkeypatch
):
    choose = random.Random(1).choice
    days = [1, 2, 63, 64, 65, 127, 128, 191, 192, 255, 256, 319, 320, 365, 366]
    nests = [None, *map(str, range(60))]
    statuses = ["Active", "Active", None, "Failed-Flooded"]
    column_values = ["A", "B"], [2020, 2024], nests, days, ["nest"], statuses, [""]
    visits = [tuple(map(choose, column_values)) for _ in range(3000)]
    visits += [
        ("C", 2020, "once", 9, "nest", "Active", ""),
        ("D", 2020, "lost", 9, "nest", "Failed-Flooded", ""),
    ]
    materialized = []
    monkeypatch.setattr(
        detection,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    assert_same_rows(
        detection.count_sighting_opportunities(
            spark.createDataFrame(visits, VISITS_SCHEMA)
        ),
        reference_detection_counts(visits),
    )
    assert max(df.count() for df in materialized) < len(visits) / 4
