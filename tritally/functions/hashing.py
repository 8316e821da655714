"""Deterministic hash families for vertex colors, edge buckets and sketch columns.

A family has one member per coloring run or sketch row. The members are embedded in the query plan
as an array literal, so applying all of them to a table takes one ``explode`` and no join.
"""

from __future__ import annotations

import random
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.settings import require_positive

# Moduli of the linear family: the one that coefficient tables are generated for, and the largest
# one whose products are guaranteed to fit in 64 bits.
TABLE_PRIME = 8191
LARGE_PRIME = 2**31 - 1

DEFAULT_SEED = 42

# Maximum number of runs or sketch rows per family, to keep the array literal small.
MAX_HASH_FUNCTIONS = 10_000


class Coefficients(NamedTuple):
    """Coefficients of linear hash ``j``: ``a*x + b`` gives the slot and ``c*x + d`` the sign."""

    j: int
    a: int
    b: int
    c: int
    d: int


class Seeds(NamedTuple):
    """Slot and sign seeds for member ``j`` of a ``MixedHashes`` family."""

    j: int
    slot_seed: int
    sign_seed: int


@dataclass(frozen=True)
class HashFamily(ABC):
    """An ordered set of hash functions over 64-bit integers, each identified by its ``j``."""

    rows: tuple[Coefficients | Seeds, ...]

    def __post_init__(self) -> None:
        if not 1 <= len(self.rows) <= MAX_HASH_FUNCTIONS:
            raise ValueError(
                f"a hash family must have from 1 to {MAX_HASH_FUNCTIONS} members"
            )
        if len(set(self.ids)) < len(self.rows):
            raise ValueError("each member of a hash family needs its own j")

    def __len__(self) -> int:
        return len(self.rows)

    def __getitem__(self, positions: slice) -> HashFamily:
        return replace(self, rows=self.rows[positions])

    @property
    def ids(self) -> list[int]:
        """The ``j`` of every member, in order."""
        return [row.j for row in self.rows]

    def members(self) -> Column:
        """Return an array literal with a struct of ``position``, ``j`` and constants per member."""
        structs = []
        for position, row in enumerate(self.rows):
            fields = ", ".join(
                f"'{name}', {value:d}L" for name, value in row._asdict().items()
            )
            structs.append(f"named_struct('position', {position}, {fields})")
        return F.expr(f"array({', '.join(structs)})")

    def first(self) -> Column:
        """Return the first member, for jobs that need a single coloring."""
        return self[:1].members()[0]

    def slot(self, member: Column, value: Column, num_slots: int | Column) -> Column:
        """Hash ``value`` to a color or sketch column from 0 to ``num_slots - 1``."""
        return F.pmod(self.code(member, value), num_slots).cast("int")

    @property
    @abstractmethod
    def classes(self) -> int:
        """The maximum number of values that the family can distinguish."""

    @abstractmethod
    def fold(self, value: Column) -> Column:
        """Return the canonical form shared by all values that every member hashes like ``value``."""

    @abstractmethod
    def code(self, member: Column, value: Column) -> Column:
        """Return the hash of ``value`` before it is reduced to a slot."""

    @abstractmethod
    def sign(self, member: Column, value: Column) -> Column:
        """Hash ``value`` to a sign, -1 or 1."""

    @abstractmethod
    def describe(self) -> dict:
        """Serialize the family to a JSON-compatible dict for ``restore_family``."""


@dataclass(frozen=True)
class LinearHashes(HashFamily):
    """The pairwise independent family ``(a*x + b) mod prime``.

    Values that are equal modulo the prime always collide, and evenly spaced values share a color
    more often than expected by chance. ``MixedHashes`` has neither weakness.
    """

    prime: int = TABLE_PRIME

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 2 <= self.prime <= LARGE_PRIME:
            raise ValueError(f"prime must be from 2 to {LARGE_PRIME}, got {self.prime}")
        for row in self.rows:
            if (
                min(row.a, row.c) < 1
                or min(row.b, row.d) < 0
                or max(row[1:]) >= self.prime
            ):
                raise ValueError(f"{row} does not fit the prime {self.prime}")

    @classmethod
    def draw(
        cls, count: int, seed: int = DEFAULT_SEED, prime: int = LARGE_PRIME
    ) -> LinearHashes:
        """Sample ``count`` members; for a given seed, a smaller family is a prefix of a larger."""
        require_positive(count=count)
        randrange = random.Random(seed).randrange
        rows = (
            Coefficients(
                j,
                randrange(1, prime),
                randrange(prime),
                randrange(1, prime),
                randrange(prime),
            )
            for j in range(count)
        )
        return cls(tuple(rows), prime)

    @classmethod
    def from_table(
        cls,
        coefficients_df: DataFrame,
        count: int | None = None,
        prime: int = TABLE_PRIME,
    ) -> LinearHashes:
        """Load the first ``count`` rows by ``j`` (default: all) of a ``(j, a, b, c, d)`` table."""
        if count is not None:
            require_positive(count=count)
        first_rows = (
            coefficients_df.select(*Coefficients._fields)
            .orderBy("j")
            .take(count or MAX_HASH_FUNCTIONS + 1)
        )
        rows = [Coefficients(*row) for row in first_rows]
        if count is not None and len(rows) < count:
            raise ValueError(
                f"{count} coefficient rows are needed, the table has {len(rows)}"
            )
        return cls(tuple(rows), prime)

    @property
    def classes(self) -> int:
        return self.prime

    def fold(self, value: Column) -> Column:
        return F.pmod(value, self.prime)

    def code(self, member: Column, value: Column) -> Column:
        return (member["a"] * self.fold(value) + member["b"]) % self.prime

    def sign(self, member: Column, value: Column) -> Column:
        parity = (member["c"] * self.fold(value) + member["d"]) % self.prime % 2
        return (2 * parity - 1).cast("int")

    def describe(self) -> dict:
        return {
            "family": "linear",
            "prime": self.prime,
            "rows": [list(row) for row in self.rows],
        }


@dataclass(frozen=True)
class MixedHashes(HashFamily):
    """Seeded ``xxhash64`` functions, which behave as if fully random on any pattern of ids."""

    @classmethod
    def draw(cls, count: int, seed: int = DEFAULT_SEED) -> MixedHashes:
        """Sample ``count`` members; for a given seed, a smaller family is a prefix of a larger."""
        require_positive(count=count)
        getrandbits = random.Random(seed).getrandbits
        return cls(
            tuple(Seeds(j, getrandbits(63), getrandbits(63)) for j in range(count))
        )

    @property
    def classes(self) -> int:
        return 2**64

    def fold(self, value: Column) -> Column:
        return value

    def code(self, member: Column, value: Column) -> Column:
        return F.xxhash64(member["slot_seed"], value.cast("bigint"))

    def sign(self, member: Column, value: Column) -> Column:
        return F.when(
            F.xxhash64(member["sign_seed"], value.cast("bigint")) < 0, -1
        ).otherwise(1)

    def describe(self) -> dict:
        return {"family": "mixed", "rows": [list(row) for row in self.rows]}


def restore_family(description: dict) -> HashFamily:
    """Deserialize a family from the output of ``HashFamily.describe``."""
    rows = description["rows"]
    if description["family"] == "linear":
        return LinearHashes(
            tuple(Coefficients(*row) for row in rows), description["prime"]
        )
    return MixedHashes(tuple(Seeds(*row) for row in rows))


def seeded_hash(seed: int, *columns: str) -> Column:
    """Return a deterministic 64-bit hash of the seed and the given integer columns."""
    values = (F.col(name).cast("bigint") for name in columns)
    return F.xxhash64(F.lit(seed).cast("bigint"), *values)


def seeded_fraction(seed: int, *columns: str) -> Column:
    """Return ``seeded_hash`` scaled to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(seed, *columns), 11) / float(2**53)
