"""Domain constants for the field log and per-study configuration."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

NEST, CHICK = "nest", "chick"
STAGES = (NEST, CHICK)

# Species codes: piping plover and least tern.
PLOVER, TERN = "PIPL", "LETE"

# Raw status values recorded by field crews. Each loss status maps to its outcome.
LIVE_CHICKS = "Live Chicks"
FLEDGED = "Fledged"
LOSS_STATUSES = {
    "Failed-Predation": "predation",
    "Failed-Abandoned": "abandoned",
    "Failed-Weather": "weather",
    "Failed-Flooded": "flooded",
    "Failed-Unknown": "unknown",
    "Unknown Outcome": "unknown",
}
CHICK_STATUSES = (LIVE_CHICKS, FLEDGED, *LOSS_STATUSES)

HATCH = "hatch"
SUCCESS = "success"
CENSORED = "censored"
PREDATION, UNKNOWN = "predation", "unknown"

# The 0/1 indicator columns of an exposure table, mapped to the outcomes that set them.
LOSS_FLAGS = {
    "p": "predation",
    "a": "abandoned",
    "w": "weather",
    "f": "flooded",
    "u": "unknown",
}
FATE_FLAGS = {
    "s": (HATCH, SUCCESS),
    **{flag: (cause,) for flag, cause in LOSS_FLAGS.items()},
}

# Covariates keyed by site and year.
TREATMENTS = ("exterior_fence", "entry_fence", "interior_fence", "lights")
CLIMATE = ("ppt", "tmin", "tmean", "tmax", "dew", "vpdmin", "vpdmax")
SITE_YEAR = ("site", "year")

# A nest's visits are ordered by date, with log position as the tiebreaker.
VISIT_ORDER = ("visit_date", "seq")


@dataclass(frozen=True)
class Study:
    """Configuration for transforming a raw log into study tables.

    Attributes:
        first_year: Visits before this year are excluded.
        last_panel_year: The last year of the site-by-year abundance series.
        fledging_days: Per-species threshold in days; a brood observed for longer is old enough to fledge.
        technique_prefixes: Maps nest ID prefixes to monitoring techniques.
        default_technique: The technique for nest IDs that match no prefix.
        missing_covariate: The fill value for missing treatment or climate values; None leaves them null.
        blank_is_missing: Whether an empty chick status means "no brood" rather than a brood visit.
        sites: The study's site names. If set, they override the `study_sites` table.
    """

    first_year: int = 2010
    last_panel_year: int = 2025
    fledging_days: Mapping[str, int] = field(
        default_factory=lambda: {PLOVER: 27, TERN: 20}
    )
    technique_prefixes: Mapping[str, str] = field(
        default_factory=lambda: {"I-": "inside", "O-": "outside"}
    )
    default_technique: str = "outside"
    missing_covariate: int | None = 0
    blank_is_missing: bool = False
    sites: Sequence[str] | None = None

    def __post_init__(self):
        if isinstance(self.sites, str):
            raise TypeError("sites must be a list of names")
        if self.sites is not None:
            object.__setattr__(self, "sites", tuple(sorted(set(self.sites))))


DEFAULT_STUDY = Study()
