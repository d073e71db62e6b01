"""Registry of the library's jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clutchwork.models import (
    abundance,
    census,
    fits,
    forecasts,
    model_check,
    posteriors,
    predation,
    selection,
    treatment_effects,
)
from clutchwork.plans import (
    cleaning,
    corrections,
    covariates,
    full_run,
    impact,
    ingest,
    log_quality,
    model_inputs,
    monitoring,
    preparation,
    sensitivity,
    steps,
    survival,
)
from clutchwork.streaming import corrections as followed_corrections
from clutchwork.streaming import visits as followed_visits

_MODULES = (
    *(
        preparation,
        cleaning,
        full_run,
        ingest,
        corrections,
        followed_visits,
        followed_corrections,
    ),
    *(log_quality, sensitivity, covariates, model_inputs, survival, monitoring, impact),
    *(
        fits,
        model_check,
        selection,
        predation,
        forecasts,
        posteriors,
        abundance,
        census,
        treatment_effects,
        steps,
    ),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first two parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
