"""Maps of fixed size that tell Spark tasks which 64-bit hashes may matter.

They never miss a hash of the table they were made from. Others may share its place, so what passes is joined or counted
exactly afterwards. The size does not grow with the data, which makes the maps safe to send to every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS, BLOCK = 1 << 24, 1 << 15


def places(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(20)).astype(np.int64) % BITS


def _place(name: str) -> Column:
    return F.expr(f"cast(pmod(shiftrightunsigned({name}, 20), {BITS}) as bigint)")


def bitmap(hashes: DataFrame, name: str) -> np.ndarray:
    """A packed bitmap with a bit set for every hash in the long column ``name``."""
    bits = hashes.select(_place(name).alias("bit")).groupBy(F.expr("bitmap_bucket_number(bit)").alias("n")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits"))
    marked = np.zeros(BITS, dtype=bool)
    for r in bits.collect():  # at most BITS / 32768 rows of 4 KB
        flags = np.unpackbits(np.frombuffer(bytes(r["bits"]), np.uint8), bitorder="little")
        # Bucket n holds the values 32768 (n - 1) + 1 to 32768 n, and bucket 0 the value 0.
        at = (r["n"] - 1) * len(flags) + np.flatnonzero(flags) + 1 if r["n"] else np.zeros(1, np.int64)
        marked[at[at < BITS]] = True
    return np.packbits(marked)


def unpacked(packed: np.ndarray) -> np.ndarray:
    return np.unpackbits(packed).view(bool)


def greatest(hashes: DataFrame, name: str, value: Column) -> np.ndarray:
    """A byte for each place: the greatest ``value`` (1 to 255) of the hashes there, and 0 where there is none."""
    def pack(table: pa.Table) -> pa.Table:
        at, block = np.asarray(table["place"]), np.zeros(BLOCK, np.uint8)
        block[at % BLOCK] = np.asarray(table["value"])
        return pa.table({"block": [int(at[0]) // BLOCK], "bytes": [block.tobytes()]})

    top = hashes.groupBy(_place(name).alias("place")).agg(F.max(value.cast("int")).alias("value"))
    out = np.zeros(BITS, np.uint8)
    for r in top.groupBy(F.expr(f"place div {BLOCK}")).applyInArrow(pack, "block long, bytes binary").collect():  # at most BITS / BLOCK rows
        out[r["block"] * BLOCK:(r["block"] + 1) * BLOCK] = np.frombuffer(bytes(r["bytes"]), np.uint8)
    return out
