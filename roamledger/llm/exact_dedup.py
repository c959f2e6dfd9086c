"""Exact deduplication with content-defined chunking, using only DataFrame operations.

Texts are split at content-defined boundaries and the chunks are deduplicated byte for byte. This is the only step
that shuffles text, and it establishes a digest prefix length that identifies each chunk without collisions.
A text's recipe is its ordered list of chunk ids, so two texts are equal if and only if their recipes are equal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    explode_outer,
    get,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from roamledger.scaling import skew_join
from roamledger.session import materialized

# Candidate chunk boundaries: after a period, a newline, or 1,024 characters without either.
_CHUNK_UNIT_PATTERN = r"(?s)[^.\n]{0,1023}."
_DIGEST_BYTES = 32


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Lowercasing runs of ASCII is several times faster than ``translate``."""
    runs = regexp_extract_all(text, lit(r"[\x00-\x7F]++|[^A-Z]++"), 0)
    return array_join(
        transform(runs, lambda run: when(run < "\x80", lower(run)).otherwise(run)), ""
    )


def chunk_documents(docs: DataFrame, chunk_bytes: int = 1024) -> DataFrame:
    """Split documents into content-defined chunks, returning ``doc_id``, ASCII-lowercased ``text`` and ``chunks``.

    Each unit's hash determines whether it ends a chunk, with probability proportional to its length. Chunks thus
    average about ``chunk_bytes``, and an edit affects only nearby chunks. An empty text has no chunks.
    """
    texts = docs.select(
        "doc_id",
        lower_ascii(coalesce(col("text").cast("string"), lit(""))).alias("text"),
    )
    units, ends = col("units"), col("ends")

    def get_boundary(unit: Column, unit_idx: Column) -> Column:
        is_boundary = pmod(xxhash64(unit), lit(chunk_bytes)) < octet_length(unit)
        return when(is_boundary | (unit_idx == size(units) - 1), unit_idx + 1)

    def build_chunk(end: Column, chunk_idx: Column) -> Column:
        start = coalesce(get(ends, chunk_idx - 1), lit(0))
        return concat_ws("", F.slice(units, start + 1, end - start))

    return (
        texts.withColumn(
            "units", regexp_extract_all("text", lit(_CHUNK_UNIT_PATTERN), 0)
        )
        .withColumn("ends", array_compact(transform(units, get_boundary)))
        .select("doc_id", "text", transform(ends, build_chunk).alias("chunks"))
    )


def _digest(chunk: Column) -> Column:
    return unhex(sha2(chunk, 256))


def build_chunk_catalog(chunked_docs: DataFrame) -> DataFrame:
    """Return ``digest``, ``n_bytes`` and ``uses`` for each distinct chunk, compared byte for byte."""
    chunks = chunked_docs.select(explode_outer("chunks").alias("chunk")).filter(
        "chunk IS NOT NULL"
    )
    counts = chunks.groupBy("chunk").agg(count("*").alias("uses"))
    return counts.select(
        _digest(col("chunk")).alias("digest"),
        octet_length("chunk").alias("n_bytes"),
        "uses",
    )


def find_collision_free_id_bytes(catalog: DataFrame, id_bytes: int) -> int:
    """Double ``id_bytes`` until digest prefixes of that length are unique across the catalog."""
    while (
        not catalog.groupBy(substring("digest", 1, id_bytes))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        if id_bytes >= _DIGEST_BYTES:
            raise ValueError("two different chunks have the same SHA-256 digest")
        id_bytes *= 2
    return id_bytes


def build_chunk_recipes(
    docs: DataFrame, chunk_bytes: int = 1024, id_bytes: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``recipe`` (collision-free chunk ids) and ``text_sha256`` for each ASCII-lowercased text."""
    chunked_docs = chunk_documents(docs, chunk_bytes)
    id_bytes = find_collision_free_id_bytes(
        materialized(build_chunk_catalog(chunked_docs).select("digest")), id_bytes
    )
    chunk_ids = transform(
        "chunks", lambda chunk: substring(_digest(chunk), 1, id_bytes)
    )
    return chunked_docs.select(
        "doc_id", chunk_ids.alias("recipe"), sha2("text", 256).alias("text_sha256")
    )


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 1024, id_bytes: int = 8
) -> DataFrame:
    """Group identical texts, ignoring ASCII case, and mark the largest ``doc_id`` in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row. Null and empty
    texts form one group. A null id sorts lowest and is kept only if its group has no other ids. Duplicate rows
    all count toward the group size, and are all ``kept`` if their id is. Groups are partially aggregated before
    the shuffle, so a group's rows never need to be in a single partition.
    """
    recipes = materialized(build_chunk_recipes(docs, chunk_bytes, id_bytes))
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return skew_join(recipes, groups, ["recipe"]).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )
