"""Registry of all queries, keyed by name."""

from inspect import isfunction

from reprobe.plans import (
    audits,
    equipment,
    estimates,
    flow,
    live,
    models,
    rates,
    reports,
    upkeep,
)

QUERY_MODULES = (
    reports,
    audits,
    upkeep,
    rates,
    flow,
    equipment,
    live,
    estimates,
    models,
)

QUERIES = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
