"""Election constants and job argument validation."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import product

# The codes of Brazil's states and Federal District, then ZZ for the votes cast abroad.
STATES = tuple(
    "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO ZZ".split()
)

# The date of each election round (turno).
ROUND_DAYS = {1: date(2022, 10, 2), 2: date(2022, 10, 30)}
ROUNDS = tuple(ROUND_DAYS)

# The event code and message logged when a machine counts a vote.
VOTE_EVENT = "VOTA"
VOTE_MESSAGE = "O voto do eleitor foi computado"

# The message logged, under the same event code, when the booth opens for the next voter.
OPENING_MESSAGE = "Cabine liberada para a próxima pessoa"

# The record types for warnings and errors.
WARNING_TYPES = ("ALERTA", "ERRO")

# A run is more than MIN_COUNT consecutive short gaps, each of at most MAX_GAP seconds.
MAX_GAP = 10
MIN_COUNT = 5

# Required format of a threshold argument: a plain positive integer that fits in 64 bits.
THRESHOLD_PATTERN = "[1-9][0-9]{0,17}"

# A gap above IDLE_GAP seconds means that nobody was waiting; one above PAUSE_GAP is a pause.
IDLE_GAP = 300
PAUSE_GAP = 600

# Minimum number of gaps for a machine's proportions and medians to be meaningful.
MIN_GAPS = 20


@dataclass(frozen=True)
class Election:
    """Election settings for a load: the two round dates and the vote event code and message."""

    days: tuple[date, date] = tuple(ROUND_DAYS.values())
    vote_event: str = VOTE_EVENT
    vote_message: str = VOTE_MESSAGE


ELECTION = Election()


class InvalidArgumentError(ValueError):
    """Raised when a job receives an invalid state, election round or threshold."""


@dataclass(frozen=True)
class Scope:
    """The states and election rounds that a job processes."""

    ufs: tuple[str, ...]
    turnos: tuple[int, ...]

    @classmethod
    def of(cls, ufs: Iterable[str] = STATES, turnos: Iterable[int] = ROUNDS) -> Scope:
        """Build a scope, validating the values without trimming, casting or case folding."""
        ufs = (ufs,) if isinstance(ufs, str) else tuple(ufs)
        turnos = (turnos,) if isinstance(turnos, int) else tuple(turnos)
        for uf in ufs:
            if uf not in STATES:
                raise InvalidArgumentError(
                    f"unknown state {uf!r}; use one of {', '.join(STATES)}"
                )
        for turno in turnos:
            if not _is_integer(turno) or turno not in ROUNDS:
                raise InvalidArgumentError(f"turno must be 1 or 2, not {turno!r}")
        return cls(tuple(sorted(set(ufs))), tuple(sorted(set(turnos))))

    @property
    def pairs(self) -> list[tuple[str, int]]:
        """All ``(uf, turno)`` pairs in the scope."""
        return list(product(self.ufs, self.turnos))


def check_positive(**arguments: int) -> None:
    """Validate that every keyword argument is a positive integer below 10^18."""
    for name, value in arguments.items():
        if not _is_integer(value) or not 1 <= value < 10**18:
            raise InvalidArgumentError(
                f"{name} must be a positive integer below 10^18, not {value!r}"
            )


def _is_integer(value: object) -> bool:
    return isinstance(value, int) and not isinstance(value, bool)
