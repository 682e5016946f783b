"""Mean, minimum and maximum of numbers as they are written, whatever their size."""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.functions.columns import number_or_null, strip_ws

# No digit is ever rounded away: sums and products take as many as they need.
EXACT = decimal.Context(prec=decimal.MAX_PREC, Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN)
GROUPS = 50_000  # groups that a task adds up at once


def half_even(value: Fraction, places: int) -> float:
    """The nearest decimal with so many places, an even one if two are as near, as a double."""
    return float(Fraction(round(value * 10**places), 10**places))


def _partial_sums(keys: list[str]):
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, list] = {}

        def done() -> pd.DataFrame:
            rows = [(*key, n, str(total), str(low), str(high)) for key, (n, total, low, high) in sums.items()]
            sums.clear()
            return pd.DataFrame(rows, columns=[*keys, "n", "total", "low", "high"])

        for batch in batches:
            for *key, text, copies in batch.itertuples(index=False):
                value = decimal.Decimal(text)
                # Below the smallest double a number counts as 0; its digits could fill any memory.
                value = value if float(value) else decimal.Decimal(0)
                n, total, low, high = sums.get(tuple(key), (0, 0, value, value))
                total = EXACT.add(total, EXACT.multiply(value, copies))
                sums[tuple(key)] = [n + copies, total, min(low, value), max(high, value)]
            if len(sums) > GROUPS:
                yield done()
        yield done()

    return add_up


def exact_stats(rows: DataFrame, keys: list[str], value: str = "value", places: int = 2) -> DataFrame:
    """Per group: ``value_count`` (texts in ``value`` that are numbers), and their ``mean_value``,
    ``min_value`` and ``max_value``, rounded half to even; null without numbers.

    Equal texts are counted before anything is shuffled, tasks add up exact decimals, and only their
    sums are merged. The result is that of exact arithmetic, so it does not depend on the order of rows.
    """
    number = F.when(number_or_null(value).isNotNull(), strip_ws(value))
    counted = rows.groupBy(*keys, number.alias("value")).agg(F.count("*").alias("copies"))
    groups = counted.select(*keys).distinct()
    fields = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)
    parts = counted.where("value is not null").mapInPandas(_partial_sums(keys), f"{fields}, n long, total string, low string, high string")

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        n = int(part["n"].sum())
        total = sum((Fraction(decimal.Decimal(t)) for t in part["total"]), Fraction(0))
        low, high = (pick(Fraction(decimal.Decimal(v)) for v in part[c]) for pick, c in ((min, "low"), (max, "high")))
        return pd.DataFrame([[*part[keys].iloc[0], n, *(half_even(v, places) for v in (total / n, low, high))]])

    found = parts.groupBy(*keys).applyInPandas(merge, f"{fields}, value_count long, mean_value double, min_value double, max_value double")
    return groups.join(found, keys, "left").withColumn("value_count", F.coalesce("value_count", F.lit(0)).cast("bigint"))
