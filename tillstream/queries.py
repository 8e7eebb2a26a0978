"""Query registry, keyed by name: public functions in the modules below that take (spark, data_dir, ...)."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstream.ingest import queries as ingest
from tillstream.learning import automation, demand, visitors
from tillstream.learning import customers as customer_models
from tillstream.maintenance import queries as maintenance
from tillstream.plans import (
    audits,
    customers,
    estimates,
    monitors,
    orders,
    products,
    sessions,
    stock,
)
from tillstream.streaming import queries as streaming

_QUERY_MODULES = (
    ingest,
    maintenance,
    audits,
    monitors,
    orders,
    products,
    customers,
    stock,
    sessions,
    estimates,
    streaming,
    customer_models,
    demand,
    visitors,
    automation,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
