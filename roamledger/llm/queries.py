"""Text processing queries with production parameters, run on the ``documents`` table in a data directory."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from roamledger.llm.exact_dedup import find_exact_duplicates
from roamledger.llm.jaccard_join import JaccardJoin
from roamledger.llm.license_scan import fit_license_model, scan_licenses
from roamledger.llm.lm_scoring import score_leave_one_out
from roamledger.llm.packing import tokenize_into_pieces, pack_pieces
from roamledger.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    train_identifier_dictionary,
)
from roamledger.llm.sentence_pieces import encode_pieces
from roamledger.llm.token_files import read_token_files, write_token_files
from roamledger.llm.tokenizing import resolve_vocabulary_path
from roamledger.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from roamledger.scaling import spread
from roamledger.session import SMALL_ARROW_BATCHES, new_scratch_path

SEQUENCE_TOKENS = 1024
TOXIC_FROM = 0.3

_KNOWN_SECRETS = ("assign", "access", "hex")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning for parallelism if it is a single file.

    Every query calls this, so it also configures small Arrow batches for sessions not created by ``build_session``.
    """
    spark.conf.set(*SMALL_ARROW_BATCHES)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return spread(docs) if len(docs.inputFiles()) == 1 else docs


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"].values.to_numpy().view("<u4")
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(batch["ids"].offsets.to_numpy())
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(np.array(checksums, np.int64))
        )


def token_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, token count and checksum."""
    output_path = out_dir or new_scratch_path(spark)
    write_token_files(
        read_documents(spark, data_dir),
        output_path,
        resolve_vocabulary_path("word_bpe_49k.json"),
        end_id=1,
    )
    tokens_df = read_token_files(spark, output_path)
    return tokens_df.mapInArrow(
        _compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into chunks of byte-level BPE tokens that fit a training sequence, each with a checksum."""
    pieces_df = tokenize_into_pieces(
        docs,
        resolve_vocabulary_path("byte_bpe_50k.json"),
        end_id=2,
        capacity=SEQUENCE_TOKENS,
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence using best-fit bin packing."""
    return pack_pieces(
        build_training_pieces(read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by Jaccard similarity >= 0.9 on three-word shingles."""
    return JaccardJoin(read_documents(spark, data_dir), n=3, threshold=0.9).components()


def _format_spans(spans: Column) -> Column:
    """Format full matches as comma-separated ``kind:start:end`` entries, sorted by start offset and then kind."""

    def to_full_match(span: Column) -> Column:
        kind_rank = array_position(lit([*_KNOWN_SECRETS, "novel"]), span.kind)
        return struct(
            (span.start - span.lead).alias("start"),
            kind_rank,
            span.kind.alias("kind"),
            span.end.alias("end"),
        )

    matches = sort_array(transform(spans, to_full_match))
    return concat_ws(
        ",",
        transform(
            matches, lambda match: concat_ws(":", match.kind, match.start, match.end)
        ),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's secrets. ``base_sha256`` hashes the spans that match known patterns.

    An assignment's span runs from the matched name to the end of its value.
    """
    docs = read_documents(spark, data_dir)
    secrets_df = find_secrets(docs, SecretScanner(train_identifier_dictionary(docs)))

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return secrets_df.select(
        "doc_id",
        *map(count_secrets, _KNOWN_SECRETS),
        sha2(
            _format_spans(F.filter("secrets", lambda span: span.kind != "novel")), 256
        ).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
        count_secrets("novel"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families detected in each document, with the matching paragraphs."""
    docs = read_documents(spark, data_dir)
    return scan_licenses(docs, fit_license_model(docs))


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on 75% of the ``labels`` table, holding out the rest for evaluation."""
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    return fit_toxicity(
        read_documents(spark, data_dir), labels_df.filter(~_is_holdout())
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    scores_df = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir), TOXIC_FROM
    )
    return scores_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a leave-one-out trigram language model."""
    return score_leave_one_out(read_documents(spark, data_dir), order=3)


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with SentencePiece and report whether decoding reproduces the text."""
    encoded_df = encode_pieces(
        read_documents(spark, data_dir),
        resolve_vocabulary_path("piece_bpe_32k.model"),
        verify=True,
    )
    return encoded_df.selectExpr(
        "doc_id", "BIGINT(size(ids)) AS n_pieces", "round_trip", "ids"
    )
