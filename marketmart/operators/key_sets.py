"""Filter rows by a materialized key set, avoiding a shuffle where possible."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    unix_date,
)

from marketmart.runtime import broadcast_if_small, fits_broadcast, materialize


@dataclass(frozen=True)
class KeySet:
    """A set of keys with null-safe join conditions for testing membership."""

    members: DataFrame
    match: list[Column]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "KeySet":
        """Build a key set from a materialized DataFrame.

        If the set is too large to broadcast and the last key column is a date, dates are packed
        into 64-day bitmaps. A set that is still too large falls back to a shuffle join.
        """
        members = df.select(*keys)
        key_exprs = list(map(col, keys))
        bitmap_conditions = []
        aliases = [f"member_{key}" for key in keys]
        if members.dtypes[-1][1] == "date" and not fits_broadcast(members):
            epoch_day = unix_date(keys[-1])
            key_exprs[-1] = shiftright(epoch_day, 6)
            bit_index = coalesce(epoch_day, lit(0)).bitwiseAND(63)
            bitmask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
            bitmaps = members.groupBy(*key_exprs).agg(bit_or(bitmask))
            members = materialize(bitmaps.toDF(*aliases, "packed_days"))
            bitmap_conditions = [col("packed_days").bitwiseAND(bitmask) != 0]
        else:
            members = members.toDF(*aliases)
        key_conditions = [
            expr.eqNullSafe(col(alias)) for expr, alias in zip(key_exprs, aliases)
        ]
        return cls(broadcast_if_small(members), key_conditions + bitmap_conditions)

    def inside(self, df: DataFrame) -> DataFrame:
        return df.join(self.members, self.match, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        return df.join(self.members, self.match, "left_anti")
