"""Registry of all jobs by name. A job is a function of ``(spark, source_dir)`` that returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart.analysis import jobs as analysis
from starmart.builds import jobs as builds
from starmart.estimates import jobs as estimates
from starmart.history import jobs as history
from starmart.ingest import jobs as ingest
from starmart.lineage import jobs as lineage
from starmart.maintenance import jobs as maintenance
from starmart.metrics import jobs as metrics
from starmart.plans import jobs as staging
from starmart.plans.conformed import jobs as conformed
from starmart.plans.layered import jobs as layered
from starmart.quality import jobs as quality
from starmart.streaming import jobs as streaming

Job = Callable[..., DataFrame]

_MODULES = (
    ingest,
    staging,
    layered,
    conformed,
    builds,
    quality,
    metrics,
    analysis,
    history,
    maintenance,
    streaming,
    lineage,
    estimates,
)

JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).partition("\n")[0]


def accepts_parameter(job: Job, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters
