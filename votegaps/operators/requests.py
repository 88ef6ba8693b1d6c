"""Validate job requests whose arguments are user-entered strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from votegaps.election import MIN_COUNT, ROUNDS, STATES, THRESHOLD_PATTERN
from votegaps.functions.records import is_one_of
from votegaps.operators.state_rounds import collect_state_rounds

# Supported commands: load a state, write its histogram, search it for runs.
LOAD_COMMAND = "processa"
HISTOGRAM_COMMAND = "frequencias"
RUNS_COMMAND = "sequencias"


def validate_requests(requests: DataFrame, states: Iterable[str] = STATES) -> DataFrame:
    """Cast each request's arguments, or report its first invalid argument in ``erro``.

    Values are case-sensitive and are not trimmed. Thresholds apply only to run searches.
    """
    is_search = col("comando") == RUNS_COMMAND
    checks = {
        "comando": is_one_of(
            col("comando"), (LOAD_COMMAND, HISTOGRAM_COMMAND, RUNS_COMMAND)
        ),
        "uf": is_one_of(col("uf"), states),
        "turno": is_one_of(col("turno"), map(str, ROUNDS)),
        "segundos": ~is_search | _is_positive_integer(col("segundos")),
        "quantidade": ~is_search | _is_positive_integer(col("quantidade")),
    }
    is_valid = col("erro").isNull()

    def cast_if(name: str, data_type: str, condition: Column) -> Column:
        return when(condition, col(name).try_cast(data_type)).alias(name)

    return (
        requests.fillna(str(MIN_COUNT), "quantidade")
        .withColumn(
            "erro", coalesce(*(when(~check, name) for name, check in checks.items()))
        )
        .select(
            "request_id",
            "erro",
            cast_if("comando", "string", is_valid),
            cast_if("uf", "string", is_valid),
            cast_if("turno", "int", is_valid),
            cast_if("segundos", "bigint", is_valid & is_search),
            cast_if("quantidade", "bigint", is_valid & is_search),
        )
    )


def get_requested_state_rounds(
    validated: DataFrame, command: str
) -> list[tuple[str, int]]:
    """Return the distinct ``(uf, turno)`` pairs in valid requests for ``command``."""
    return collect_state_rounds(validated.filter(col("comando") == command))


def _is_positive_integer(text: Column) -> Column:
    return text.isNotNull() & text.rlike(rf"\A{THRESHOLD_PATTERN}\z")
