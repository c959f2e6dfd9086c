"""Deduplicate rows that were delivered more than once. Rows with the same ID are exact duplicates.

IDs increase with a row's position in its file, so rows in a group have nearby IDs. When only the IDs are
needed, each block of 64 consecutive IDs is packed into a bitmap before the shuffle. This removes duplicates
and compresses the largest groups the most.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, expr


def deduplicate_lines(lines: DataFrame, *columns: str | Column) -> DataFrame:
    """Return distinct usage lines with only ``line_id`` and the given columns.

    Unlike ``dropDuplicates``, this uses a hash aggregation and removes duplicates map-side, before the shuffle.
    """
    return lines.select("line_id", *columns).distinct()


def pack_ids(df: DataFrame, id_column: str, group_columns: Sequence[str]) -> DataFrame:
    """Pack IDs into one row per group and ``id_block`` of 64 IDs, setting a bit in ``id_bits`` for each ID present."""
    id_block = expr(f"shiftright({id_column}, 6) AS id_block")
    return df.groupBy(*group_columns, id_block).agg(
        expr(f"bit_or(shiftleft(1L, INT({id_column} & 63))) AS id_bits")
    )


def unpack_ids(packed: DataFrame, id_column: str) -> DataFrame:
    """Expand the output of ``pack_ids`` to one row per ID, with the ID as the first column.

    A skewed group is too small for Spark to split while packed, so repartition by block before exploding.
    """
    return (
        packed.repartition(
            packed.sparkSession.sparkContext.defaultParallelism, "id_block"
        )
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("bit_get(id_bits, bit) = 1")
        .selectExpr(
            f"id_block * 64 + bit AS {id_column}", "* EXCEPT (id_block, id_bits, bit)"
        )
    )


def count_packed() -> Column:
    """Return an aggregate expression that counts the distinct IDs in the output of ``pack_ids``."""
    return F.sum(bit_count("id_bits"))
