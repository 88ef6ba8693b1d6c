"""Registry of all predefined queries, keyed by name."""

import inspect

from votegaps.queries import (
    archives,
    feed,
    gaps,
    lines,
    machines,
    models,
    quality,
    requests,
    runs,
    timeline,
    upkeep,
)

MODULES = (
    archives,
    feed,
    gaps,
    lines,
    machines,
    models,
    quality,
    requests,
    runs,
    timeline,
    upkeep,
)

# Every public function defined in these modules is registered as a query.
QUERIES = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
