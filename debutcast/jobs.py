"""All jobs by name: the public functions of the job modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from debutcast.plans import (
    accuracy,
    catalog,
    descriptions,
    door_sales,
    end_to_end,
    fiscal,
    forecasts,
    launches,
    loading,
    matching,
    refresh,
    scale,
    signatures,
)
from debutcast.streaming import products, sales

_JOB_MODULES = (
    loading,
    catalog,
    descriptions,
    matching,
    launches,
    signatures,
    scale,
    forecasts,
    end_to_end,
    refresh,
    fiscal,
    door_sales,
    accuracy,
    products,
    sales,
)

# The jobs whose input folder holds CSV files and not tables.
_FILE_LOADING_JOBS = (loading.load_csv_files, loading.load_csv_folder)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """The public functions that these modules define, by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*_JOB_MODULES)


def get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """The job's parameters after the session and the input folder."""
    return list(inspect.signature(job).parameters.values())[2:]


def runs_without_options(job: Callable[..., DataFrame]) -> bool:
    """Whether the input tables are all that the job needs."""
    return job not in _FILE_LOADING_JOBS and all(
        option.default is not inspect.Parameter.empty for option in get_job_options(job)
    )
