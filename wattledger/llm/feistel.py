"""A keyed permutation of mixed-radix numbers, using only Spark built-in functions."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROUNDS = 10
_MAX_CYCLE_WALK_STEPS = 160


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark would recompute it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_enclosing_range(value: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """Encode a number as an offset in its ``(low, high)`` range; ``ranges`` must be ascending."""

    def build_field(low: int, high: int) -> Column:
        offset = (value.cast("long") - low).alias("offset")
        return F.struct(
            offset, F.lit(low).alias("low"), F.lit(high - low + 1).alias("radix")
        )

    return F.coalesce(
        *(F.when(value <= high, build_field(low, high)) for low, high in ranges)
    )


class FeistelCipher:
    """An alternating Feistel network with SHA-256 as its round function.

    The two halves are the fields at even and odd indices. Each round adds a keyed hash of one half
    to every field of the other, modulo that field's radix, so the cipher permutes exactly the
    values that the ranges allow. Each ``tweak`` selects a different permutation.
    """

    def __init__(self, key: str, tweak: str):
        self._subkey = hashlib.sha256(f"{tweak}\n{key}".encode()).hexdigest()

    def _step(self, fields: Column, round_index: Column) -> Column:
        def is_updated(index: Column) -> Column:
            return index % 2 == round_index % 2

        def shift_field(seed: Column, field: Column, index: Column) -> Column:
            digest = F.sha2(F.concat_ws(":", seed, index), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            shifted = field.withField(
                "offset", (field["offset"] + shift) % field["radix"]
            )
            return F.when(is_updated(index), shifted).otherwise(field)

        def serialize_field(field: Column, index: Column) -> Column:
            return F.concat_ws(
                "/", field["radix"], F.when(~is_updated(index), field["offset"])
            )

        message = F.concat_ws(
            ":", F.lit(self._subkey), round_index, F.transform(fields, serialize_field)
        )
        return let(
            F.sha2(message, 256),
            lambda seed: F.transform(
                fields, lambda field, index: shift_field(seed, field, index)
            ),
        )

    def permute(self, fields: Column) -> Column:
        """Encrypt an array of :func:`with_enclosing_range` fields to numbers in the same ranges."""
        fields = fields.cast("array<struct<offset: bigint, low: int, radix: int>>")
        rounds = F.sequence(F.lit(0), F.lit(_ROUNDS - 1))
        permuted = F.aggregate(
            rounds, fields, lambda state, round_index: self._step(state, round_index)
        )
        return F.transform(permuted, lambda field: field["low"] + field["offset"])


def cycle_walk(
    start: Column,
    permute: Callable[[Column], Column],
    is_allowed: Callable[[Column], Column],
) -> Column:
    """Reapply a permutation until the result is allowed, giving a permutation of allowed values.

    If a third of all values are allowed, the probability of exhausting the step limit is below
    1e-28.
    """

    def walk(value: Column, iteration: Column) -> Column:
        return F.when((iteration > 0) & is_allowed(value), value).otherwise(
            permute(value)
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(_MAX_CYCLE_WALK_STEPS)), start, walk)
