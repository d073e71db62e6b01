"""Generate a small edge-case study dataset. All data, including the malformed text, is synthetic."""

import datetime
import math
from pathlib import Path
from random import Random

from clutchwork.study import CLIMATE, FATE_FLAGS, LOSS_STATUSES, TREATMENTS
from tests.support import write_study

LISTED_SITES = [
    "Gull Bar",
    "Gull Bay",
    'The "Spit", Upper',
    "Øre Flats",
    " Padded Pit",
    "Padded Pit",
    "NA",
    "𝔸 Cove",
]
UNLISTED_SITES = [
    "Far Shoal",
    "gull bar ",
    "Gull Ba",
    "Gull Barr",
    "Ore Flats",
    "ØRE FLATS",
    "Glul Bar",
    "",
    None,
]
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "NA",
    " NA\t",
    "i-1",
    " I-1",
    "I-1 ",
    'O-"7",x',
    "O-8\nb",
    "O-9\r\nb",
    "#1",
    "I-\\",
    "🐣",
    "￮",
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "soon",
        "20180607",
        "2023-07",
        "6/14/2022",
        "2021-02-29",
        "2021-13-01",
        "2021-06/04",
        " 2021-06-04",
    ),
    *(
        "2021-06-041",
        "2021-06-4x",
        "2021-06-04-05",
        "２０２１-06-04",
        "2020-02-29",
        "2009-12-31",
        "2010-01-01",
        "2031-5-5",
    ),
]
EDGE_CASE_STATUSES = [
    None,
    "",
    " ",
    "Active",
    "Hatched",
    "FLEDGED",
    "Failed-Predation ",
    "Failed-Other",
    "Fledged",
]
EDGE_CASE_FLAGS = [None, 2, -1, 2**31 - 1]
COUNTS = [None, None, 0, 0, 1, 2, 3, 4, -2]
YEARS = range(2019, 2027)


def write_edge_case_study(output_dir: Path, seed: int = 1) -> str:
    """Write the edge-case input tables to `output_dir` and return its path."""
    rng = Random(seed)
    visit_log = _generate_visit_log(rng)
    site_years = [
        (site, year) for site in [*LISTED_SITES, "Far Shoal"] for year in YEARS[:-1]
    ]
    return write_study(
        output_dir,
        nest_visits=visit_log,
        study_sites=[(site,) for site in LISTED_SITES],
        site_management=[
            _generate_treatment_row(rng, *key)
            for key in site_years
            if rng.random() > 0.08
        ],
        site_climate=[
            _generate_climate_row(rng, *key)
            for key in site_years
            if rng.random() > 0.08
        ]
        + [{**_generate_climate_row(rng, "Gull Bar", 2015), "ppt": math.inf}],
        visit_changes=_generate_visit_changes(rng, visit_log),
        climate_revisions=_generate_revisions(rng),
        visit_export_lines=_generate_export_lines(rng, visit_log),
        exposure_archive=_archive(rng),
        nest_counts=_generate_census(rng),
    )


def _maybe_edge_case(rng: Random, default, edge_cases: list, probability: float = 0.05):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_nest_history(rng: Random, nest_number: int) -> list[dict]:
    nest = _maybe_edge_case(
        rng, f"{rng.choice(['I-', 'O-', ''])}{nest_number}", EDGE_CASE_IDS, 0.08
    )
    species = _maybe_edge_case(
        rng,
        rng.choice(["PIPL", "LETE"]),
        [None, "", "pipl", "LETE ", " PIPL", "KILL"],
        0.12,
    )
    site = _maybe_edge_case(
        rng, rng.choice(["Gull Bar"] * 3 + LISTED_SITES), UNLISTED_SITES, 0.1
    )
    date = datetime.date(
        rng.choice(YEARS), _maybe_edge_case(rng, 5, [12]), rng.randint(1, 12)
    )
    fates = ["Failed-Predation"] * 3 + list(LOSS_STATUSES)
    pre_hatch_status = rng.choice([None, None, None, ""])
    statuses = [("Active", pre_hatch_status)] * rng.randint(0, 4)
    if rng.random() < 0.5:
        statuses += [(rng.choice(fates), pre_hatch_status)]
    else:
        statuses += [("Hatched", "Live Chicks")] * rng.randint(0, 5)
        statuses += [(None, rng.choice(fates + ["Fledged"] * 6))]
    visits = []
    for nest_status, chick_status in statuses:
        date += datetime.timedelta(rng.choice([0, 1, 3, 6, 7, 7, 7]))
        unpadded_date = f"{date.year}-{date.month}-{date.day}T9"
        date_str = rng.choice(
            [f"{date}", f"{date} 07:45", f"{date:%Y/%m/%d}", unpadded_date]
        )
        visits.append(
            {
                "nest": nest,
                "species": _maybe_edge_case(rng, species, [None, "PIPL", "LETE"]),
                "site": _maybe_edge_case(
                    rng, site, LISTED_SITES + UNLISTED_SITES, 0.03
                ),
                "visit_date": _maybe_edge_case(rng, date_str, EDGE_CASE_DATES, 0.04),
                "nest_status": _maybe_edge_case(
                    rng, nest_status, EDGE_CASE_STATUSES + fates
                ),
                "chick_status": _maybe_edge_case(rng, chick_status, EDGE_CASE_STATUSES),
                "n_15day": rng.choice(COUNTS),
                "n_fledge_age": rng.choice(COUNTS + [None] * 9),
                "notes": _maybe_edge_case(
                    rng, None, ['said "gone",\nthen left', "x" * 5000]
                ),
            }
        )
    return visits


def _generate_visit_log(rng: Random) -> list[dict]:
    """Generate a skewed visit log: one placeholder nest ID holds a third of the rows, many of them duplicates."""
    visits = [
        visit
        for nest_number in range(400)
        for visit in _generate_nest_history(rng, nest_number)
    ]
    placeholders = [
        {**visit, "nest": "UNK"} for visit in rng.sample(visits, len(visits) // 4)
    ]
    duplicate_visit = {
        **placeholders[0],
        "site": "Gull Bar",
        "visit_date": "2021-06-01",
        "notes": None,
    }
    visits += (
        placeholders + [duplicate_visit] * len(placeholders) + rng.sample(visits, 30)
    )
    entry_order = sorted(
        range(len(visits)),
        key=lambda i: _maybe_edge_case(rng, i, range(len(visits)), 0.1),
    )
    seqs = [-(2**63), *range(-10, 3 * len(visits), 3)][: len(visits) - 1] + [2**63 - 1]
    visit_log = [{"seq": seq, **visits[i]} for seq, i in zip(seqs, entry_order)]
    rng.shuffle(visit_log)
    return visit_log


def _generate_treatment_row(rng: Random, site: str, year: int) -> dict:
    flags = {
        name: int(
            year >= Random(site + name).choice([2019, 2021, 2022, 2023, 9999, 9999])
        )
        for name in TREATMENTS
    }
    noisy_flags = {
        name: _maybe_edge_case(rng, flag, [None, 0, 2], 0.1)
        for name, flag in flags.items()
    }
    return {"site": site, "year": year, **noisy_flags}


def _generate_climate_row(rng: Random, site: str, year: int) -> dict:
    anomaly = rng.gauss(0, 2)
    values = (
        round(baseline + anomaly + rng.gauss(0, 1), 2)
        for baseline in (25, 38, 51, 64, 38, 1, 15)
    )
    edge_cases = [None, math.nan, 0.0]
    return {
        "site": site,
        "year": year,
        **{
            name: _maybe_edge_case(rng, x, edge_cases, 0.03)
            for name, x in zip(CLIMATE, values)
        },
    }


def _generate_timestamp(rng: Random) -> datetime.datetime:
    return datetime.datetime(2026, 10, rng.randint(1, 4), tzinfo=datetime.UTC)


def _generate_visit_changes(rng: Random, visit_log: list[dict]) -> list[dict]:
    target_seqs = [visit["seq"] for visit in rng.sample(visit_log, 90)] + list(
        range(100_000, 100_020)
    )
    changes = []
    for change_id in range(300):
        op = _maybe_edge_case(
            rng,
            rng.choice(["insert", "update", "update", "delete"]),
            [None, "UPDATE", "drop"],
            0.1,
        )
        row = {} if op == "delete" else rng.choice(visit_log)
        seq = _maybe_edge_case(rng, rng.choice(target_seqs), target_seqs[:1], 0.33)
        changes.append(
            {
                **row,
                "change_id": change_id,
                "changed_at": _generate_timestamp(rng),
                "op": op,
                "seq": seq,
            }
        )
    changes += rng.sample(changes, 20)
    rng.shuffle(changes)
    return changes


def _generate_revisions(rng: Random) -> list[dict]:
    keys = [(rng.choice(LISTED_SITES), rng.choice(YEARS[-3:])) for _ in range(30)]
    revisions = [
        {
            "revision_id": i,
            "released_at": _generate_timestamp(rng),
            **_generate_climate_row(rng, *key),
        }
        for i, key in enumerate(keys)
    ]
    return revisions + revisions[:4]


def _generate_export_lines(rng: Random, visit_log: list[dict]) -> list[tuple]:
    default_columns = [
        "nest",
        "species",
        "site",
        "visit_date",
        "nest_status",
        "chick_status",
        "n_15day",
        "n_fledge_age",
    ]
    default_header = (
        "Nest,Species,Site,Visit Date,Nest Status,Chick Status,# 15 Day,LT 21+ / PP 28+"
    )
    reversed_header = '"LT(21) , PP(28)",> 15-Day,"Chick.Status",Nest-Status,Visit/Date,Site,Species,"Nest"'
    duplicate_header_columns = [
        "species",
        "nest",
        "site",
        "site",
        "visit_date",
        "n_15day",
    ]
    file_specs = {
        "a large+1 100%.csv": (default_header, default_columns, 400),
        "B.csv": (reversed_header, default_columns[::-1], 90),
        "é.csv": (
            "nest,Nest,Site,Nest,Visit Date,X..15.Day",
            duplicate_header_columns,
            60,
        ),
        "one_column.csv": ("Nest", ["nest"], 20),
        "broken_header.csv": ('"Nest,Species', default_columns[:2], 10),
        "no_header.csv": (None, default_columns, 10),
    }

    def format_csv_field(value) -> str:
        text = (
            rng.choice(["NA", "NA", ""])
            if value is None
            else str(value).replace("\n", " ").replace("\r", " ")
        )
        if isinstance(value, int):
            text = _maybe_edge_case(
                rng, text, ["2?", " 1", "+1", "1.0", "1234567890", "-", "007", "٣"]
            )
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"') or rng.random() < 0.2
            else text
        )

    lines = []
    for file_name, (header, columns, num_rows) in file_specs.items():
        lines += [] if header is None else [(file_name, 1, header)]
        for line_no, visit in enumerate(rng.sample(visit_log, num_rows), 2):
            line = ",".join(format_csv_field(visit[column]) for column in columns)
            malformed_lines = [
                "",
                line[:-9],
                line + ",",
                line + '"',
                '"' + line,
                line.replace(",", ',x"y"', 1),
                '"a" ' + line,
            ]
            lines.append(
                (file_name, line_no, _maybe_edge_case(rng, line, malformed_lines, 0.12))
            )
    rng.shuffle(lines)
    return lines


def _archive(rng: Random) -> list[dict]:
    rows = []
    for i in range(220):
        nest = _maybe_edge_case(
            rng, _maybe_edge_case(rng, f"I-{i // 2}", EDGE_CASE_IDS, 0.2), ["UNK"], 0.33
        )
        site = rng.choice(LISTED_SITES + UNLISTED_SITES)
        date = datetime.date(2021, 5, 1)
        num_visits = rng.randint(1, 5)
        for visit_index in range(num_visits):
            exposure_days = rng.choice([0, 3, 5]) if visit_index else 0
            date += datetime.timedelta(exposure_days)
            is_terminal = _maybe_edge_case(
                rng, visit_index == num_visits - 1, [True, False], 0.25
            )
            fate = rng.choice(list(FATE_FLAGS)) if is_terminal else None
            rows.append(
                {
                    **_generate_treatment_row(rng, str(site), date.year),
                    **_generate_climate_row(
                        rng, site, _maybe_edge_case(rng, date.year, [None, 2012])
                    ),
                    **{
                        flag: _maybe_edge_case(
                            rng, int(flag == fate), EDGE_CASE_FLAGS, 0.01
                        )
                        for flag in FATE_FLAGS
                    },
                    "seq": len(rows),
                    "stage": _maybe_edge_case(
                        rng, ["nest", "chick"][i % 2], ["Nest", " nest"], 0.02
                    ),
                    "nest": nest,
                    "species": rng.choice(["PIPL", " LETE", None]),
                    "technique": rng.choice(["inside", "outside"]),
                    "visit_date": _maybe_edge_case(
                        rng, date, [None, None, datetime.date(1021, 5, 1)]
                    ),
                    "julian_day": _maybe_edge_case(
                        rng, date.timetuple().tm_yday, [None, 1]
                    ),
                    "exposure": _maybe_edge_case(rng, exposure_days, [None, -3, 40]),
                }
            )
    rng.shuffle(rows)
    return rows


def _generate_census(rng: Random) -> list[dict]:
    counts = [
        {
            "count_id": count_id,
            "site": _maybe_edge_case(
                rng, rng.choice(["Gull Bar"] * 3 + LISTED_SITES), UNLISTED_SITES, 0.1
            ),
            "survey_date": _maybe_edge_case(
                rng, datetime.date(rng.choice([2009, *YEARS]), 7, 10), [None]
            ),
            "technique": _maybe_edge_case(
                rng, rng.choice(["inside", "outside"]), [None, "", "by boat"], 0.1
            ),
            "species": _maybe_edge_case(
                rng,
                rng.choice(["PIPL", "LETE"]),
                [None, " ", "pipl", "LETE ", "KILL"],
                0.2,
            ),
            "nests_seen": _maybe_edge_case(rng, rng.randint(2, 5), [None, -9, 0], 0.1),
        }
        for count_id in range(900)
    ]
    return counts + counts[:30]
