"""Registry of jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ordermart.jobs import (
    cleaning,
    customers,
    late_delivery,
    products,
    reporting,
    star,
    streams,
)

_MODULES = (cleaning, products, customers, star, reporting, late_delivery, streams)

# Every public function defined in a job module is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
