"""Plan discovery for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from raisebook.plans import (
    acquisition,
    cleaning,
    corrections,
    estimates,
    issuers,
    publishing,
    quality,
    reporting,
    streams,
)

_PLAN_MODULES = (
    acquisition,
    cleaning,
    quality,
    publishing,
    reporting,
    issuers,
    corrections,
    streams,
    estimates,
)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
