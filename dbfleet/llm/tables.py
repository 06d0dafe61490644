"""Intermediate tables of corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbfleet.session import run_dir

# Bits of the filter by which ``picked`` tells most rows apart: 4 MB at any input size.
FILTER_BITS = 1 << 25


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then neither repeat the work before it nor lose it with an executor.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def picked(docs: DataFrame, key: str, verdicts: DataFrame, once: bool = False) -> DataFrame:
    """The rows of ``docs`` with a wanted key, and with ``once`` a single one for each key.

    ``verdicts`` has a row (key, wanted) for every row of ``docs``; keys are 64-bit hashes.  Keys that
    are not wanted, or are to be thinned out, set a bit in a broadcast filter.  Rows whose bit isn't
    set stay as they are, without a shuffle of their texts; only the others are joined with their verdicts.
    """
    keys = stored(verdicts.groupBy(key).agg(F.max("wanted").alias("wanted"), F.count("*").alias("rows")), "verdicts")
    bit = F.col(key).bitwiseAND(FILTER_BITS - 1) + 1  # Spark's bitmaps count from 1
    part, place = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    marked = keys.where(~F.col("wanted") | (F.lit(once) & (F.col("rows") > 1)))
    bits = stored(marked.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(place).alias("_bits")), "key-filter")

    def filtered(df: DataFrame, inside: bool) -> DataFrame:
        byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        found: Column = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
        return df.join(F.broadcast(bits), part == F.col("_part"), "left").where(found if inside else ~found).select(df.columns)

    # As a stored table these keys have a known size, by which Spark chooses the join.
    wanted = stored(filtered(keys.where("wanted").select(key), True), "wanted-keys")
    joined = filtered(docs, True).join(wanted, key, "left_semi")
    return filtered(docs, False).unionByName(joined.dropDuplicates([key]) if once else joined)
