"""Registry of all built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tritally.plans import (
    edge_files,
    frequencies,
    sketches,
    streams,
    structure,
    triangles,
)

JOB_MODULES = (edge_files, triangles, structure, frequencies, sketches, streams)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
