"""A compact filter of values that may occur more than once.

A Bloom filter answers "was it seen?"; finding repeats takes "was it seen twice?".
The first pass counts how many rows fall on each cell of a fixed range and keeps one
bit for every cell with two rows or more. The second pass tests each row's bit: a
clear bit proves that the value occurs once, a set bit means that it may repeat.
Only cell numbers travel in the first pass, and the bits are broadcast: their size is
``cells / 8`` bytes at most, whatever the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE = 4096 * 8  # bits in one value of bitmap_construct_agg
MAX_CELLS = 1 << 29  # 64 MB of bits


def cells_for(rows: int, limit: int = MAX_CELLS) -> int:
    """A power of two, 16 cells a row up to ``limit``. Beyond the limit more values
    that occur once pass as possible repeats; none that repeats is ever missed."""
    return min(limit, max(PAGE, 1 << (16 * max(rows, 1) - 1).bit_length()))


def repeated_bits(hashes: DataFrame, cells: int, least: int = 2) -> DataFrame:
    """``(page, bits)`` of the cells on which ``least`` or more rows of the one bigint
    column of ``hashes`` fall. With 1, the bits are a plain filter of the values seen."""
    cell = F.pmod(hashes[0], F.lit(cells))
    often = hashes.groupBy(cell.alias("cell")).count().where(F.col("count") >= least)
    spot = often.select((F.col("cell") / PAGE).cast("int").alias("page"), (F.col("cell") % PAGE).alias("spot"))
    return spot.repartition("page").groupBy("page").agg(F.bitmap_construct_agg("spot").alias("bits"))


def flag_repeated(df: DataFrame, hashed: Column, bits: DataFrame, cells: int, name: str) -> DataFrame:
    """``df`` with the boolean column ``name``: whether the bit of ``hashed`` is set."""
    cell = F.pmod(hashed, F.lit(cells))
    bits = bits.select(F.col("page").alias(f"{name}_page"), F.col("bits").alias(f"{name}_bits"))
    joined = df.join(F.broadcast(bits), (cell / PAGE).cast("int") == bits[0], "left")
    spot = cell % PAGE
    octet = F.conv(F.hex(F.substring(bits[1], (spot / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    flag = F.coalesce(F.getbit(octet, (spot % 8).cast("int")) == 1, F.lit(False))
    return joined.withColumn(name, flag).drop(bits[0], bits[1])
