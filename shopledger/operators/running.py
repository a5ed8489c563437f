"""Running values per account, however large one account is."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.operators.integrity import in_ranges


def _both(total: Callable, earlier: Column, here: Column) -> Column:
    """A value before a range joined with the value inside it; either may be NULL."""
    if total is F.sum:
        return F.coalesce(earlier + here, earlier, here)
    return {F.max: F.greatest, F.min: F.least}[total](earlier, here)


def running(frame: DataFrame, account: list[str], order: list[str],
            values: dict[str, tuple[Callable, str]], current: bool = True,
            ranges: int | None = None) -> DataFrame:
    """Add to each row the sum, minimum or maximum of the account's rows up to it.

    ``values`` names each new column, with ``F.sum``, ``F.min`` or ``F.max`` and the column that it
    reads. Rows follow ``order``, which must have no ties within an account. Without ``current``
    a row's own value is left out, so an account's first row gets NULL.

    A window per account would run the busiest account in one task. Here windows run within
    ranges of about equal size, and a range takes over what its first account had before.
    """
    ranged = in_ranges(frame, [*account, *order], ranges).drop("_at")
    # A range continues one account at most, so there are fewer openings than ranges.
    earlier = (Window.partitionBy(*account).orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    openings = (ranged.groupBy(*account, "_range")
                .agg(*[total(column).alias(name) for name, (total, column) in values.items()])
                .select("_range", *[F.col(a).alias(f"_of_{a}") for a in account],
                        F.count(F.lit(1)).over(earlier).alias("_ranges"),
                        *[total(name).over(earlier).alias(f"_before_{name}")
                          for name, (total, _) in values.items()])
                .where("_ranges > 0").drop("_ranges"))
    within = (Window.partitionBy("_range", *account).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, 0 if current else -1))
    here = ranged.withColumns({name: total(column).over(within)
                               for name, (total, column) in values.items()})
    same = here["_range"] == openings["_range"]
    for a in account:
        same &= F.col(a).eqNullSafe(F.col(f"_of_{a}"))
    return (here.join(F.broadcast(openings), same, "left")
            .select(*frame.columns, *[_both(total, F.col(f"_before_{name}"), F.col(name)).alias(name)
                                      for name, (total, _) in values.items()]))
