"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.plans import catalog, loads, models, quality, reports, streams


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (loads, catalog, quality, reports, streams, models)
        for name, query in vars(module).items()
        if inspect.getmodule(query) is module and not name.startswith("_")
    }
