"""A keyed permutation of mixed-radix numbers, as a Spark SQL expression.

This is an alternating Feistel network. Each round holds the fields at even or odd indices fixed
and adds a value derived from their keyed SHA-256 to each other field, modulo its radix. Every
round is invertible, so the result is a format-preserving permutation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from equilake.llm.columns import let, named_struct

ROUNDS = 10


def permute(fields: Column, radices: Column, key: Column) -> Column:
    """Apply the permutation to ``fields``. Each element must be below its radix in ``radices``."""

    def apply_rounds(params: Column) -> Column:
        def apply_round(state: Column, round_number: Column) -> Column:
            def shift_field(seed: Column, value: Column, index: Column) -> Column:
                radix = params["radices"][index]
                shifted = (value + F.pmod(F.xxhash64(seed, index), radix)) % radix
                return F.when(index % 2 == round_number % 2, shifted).otherwise(value)

            fixed_fields = F.filter(
                state, lambda _, index: index % 2 != round_number % 2
            )
            message = [
                round_number,
                params["radices"].cast("string"),
                fixed_fields.cast("string"),
            ]
            return let(
                F.sha2(F.concat_ws("|", params["key"], *message), 256),
                lambda seed: F.transform(
                    state, lambda value, index: shift_field(seed, value, index)
                ),
            )

        rounds = F.sequence(F.lit(1), F.lit(ROUNDS))
        return F.aggregate(rounds, fields.cast("array<long>"), apply_round)

    return let(named_struct(key=key, radices=radices.cast("array<long>")), apply_rounds)
