"""Corpus pipeline: filter toxic documents, deduplicate, redact secrets, tokenize and pack into training sequences.

Every stage takes ``(spark, docs, data_dir)``. All but the last preserve the input columns. Text, including null
text, is unchanged except for secret redaction. Documents are keyed by ``doc_id`` and text: rows that match on both
are deduplicated to one, while rows that only share an id, or have a null id, are evaluated by their own text.
Null and empty texts are duplicates of each other. Every stage returns an empty result for empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    min_by,
    struct,
    when,
    xxhash64,
)

from roamledger.llm import queries
from roamledger.llm.exact_dedup import find_exact_duplicates
from roamledger.llm.jaccard_join import JaccardJoin
from roamledger.llm.packing import pack_pieces
from roamledger.llm.secret_scan import (
    SecretScanner,
    train_identifier_dictionary,
    redact_secrets,
)
from roamledger.llm.toxicity import score_toxicity
from roamledger.scaling import broadcast_if_few_keys
from roamledger.session import SMALL_ARROW_BATCHES, new_scratch_path, materialized


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all input columns in a ``row`` struct to avoid name collisions with operator output."""
    return docs.select(struct("*").alias("row"), "text")


def _document_key() -> Column:
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.select(_document_key().alias("doc_id"), "text")


def _only(docs: DataFrame, decisions: DataFrame, predicate: str) -> DataFrame:
    """Filter to documents whose decisions satisfy ``predicate``, keeping one row per document key.

    Ties go to the row that sorts first when cast to a string, since types such as maps are not orderable.
    Only dropped or duplicated keys are joined to the texts, which avoids shuffling text when there are few of them.
    """
    doc_stats = decisions.groupBy("doc_id").agg(
        expr(f"bool_and({predicate}) AS stays"), count("*").alias("rows")
    )
    flagged_keys = materialized(doc_stats.filter("NOT stays OR rows > 1"))
    keyed_rows = docs.select(_document_key().alias("doc_id"), struct("*").alias("row"))
    unique_rows = keyed_rows.join(
        broadcast_if_few_keys(flagged_keys), "doc_id", "left_anti"
    )
    if flagged_keys.filter("stays").isEmpty():
        return unique_rows.select("row.*")
    duplicate_rows = keyed_rows.join(
        broadcast_if_few_keys(flagged_keys.filter("stays")), "doc_id", "left_semi"
    )
    deduplicated_rows = duplicate_rows.groupBy("doc_id").agg(
        min_by("row", col("row").cast("string"))
    )
    return unique_rows.union(deduplicated_rows).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by the model trained on the labels in ``data_dir``."""
    spark.conf.set(*SMALL_ARROW_BATCHES)
    scored = score_toxicity(
        _wrap_rows(docs),
        queries.toxicity_model(spark, data_dir),
        queries.TOXIC_FROM,
        ["row"],
    )
    return scored.filter("predicted = 0").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case and keeping the document with the largest id."""
    return _only(docs, find_exact_duplicates(_with_document_key(docs)), "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard >= 0.8 on five-word shingles), keeping the smallest id per connected component."""
    components = JaccardJoin(_with_document_key(docs), n=5, threshold=0.8).components()
    return _only(docs, components, "doc_id = component_id")


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for the redacted texts."""
    spark.conf.set(*SMALL_ARROW_BATCHES)
    redacted = redact_secrets(
        _wrap_rows(docs), SecretScanner(train_identifier_dictionary(docs)), ["row"]
    )
    updated = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return redacted.select(
        when(col("n_secrets") > 0, updated).otherwise(col("row")).alias("row")
    ).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its ids and position in a training sequence."""
    spark.conf.set(*SMALL_ARROW_BATCHES)
    return pack_pieces(queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each to a new ``out_dir/<stage>`` directory and reading it back."""
    base_dir = out_dir or new_scratch_path(spark)
    docs = queries.read_documents(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
