"""I-Match fingerprints with lexicon randomization (Chowdhury et al., 2002; Kolcz et al., 2004), without Python UDFs.

The lexicon contains terms with mid-range inverse document frequency (IDF): common terms are not discriminative,
and rare terms are often noise. A signature is a hash of a document's sorted distinct terms within the lexicon, or
within a random subset of it. An edit changes only the signatures whose subset contains an edited term.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    first,
    isnotnull,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from roamledger.session import materialized

# Lexicon sampling fractions for each chain of nested subsets. Smaller subsets are robust to larger edits.
SUBSET_SHARES = (1 / 2, 1 / 8, 1 / 32, 1 / 128, 1 / 512)

# Broadcast lexicons of up to this many 8-byte terms; use a shuffle join for larger ones.
_BROADCAST_TERMS = 2_000_000


def _term_hashes() -> Column:
    """Return the distinct hashes of the lowercased alphanumeric tokens in ``text``."""
    text = lower(coalesce(col("text").cast("string"), lit("")))
    words = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def build_imatch_lexicon(
    docs: DataFrame, idf_range: tuple[float, float] = (0.2, 0.8)
) -> DataFrame:
    """Return the hashed ``term`` and ``idf`` of every term whose IDF is within ``idf_range``.

    IDF is normalized from 0 (term in all documents) to 1 (term in one document). Duplicate rows count separately.
    """
    num_docs = docs.count()
    doc_frequencies = (
        docs.select(explode(_term_hashes()).alias("term")).groupBy("term").count()
    )
    idf = try_divide(log(num_docs / col("count")), log(lit(num_docs)))
    return materialized(
        doc_frequencies.select("term", idf.alias("idf")).filter(
            col("idf").between(*idf_range)
        )
    )


def _signature(terms: Column) -> Column:
    return when(size(terms) > 0, F.hex(xxhash64(terms))).otherwise("")


def _subsample_terms(subsets: Column, fraction: float) -> Column:
    """Sample each chain's terms, keeping those whose per-chain hash is in the lowest ``fraction`` of the hash range."""
    cutoff = int(fraction * 2**64) - 2**63 - 1
    return transform(
        subsets,
        lambda terms, chain: F.filter(
            terms, lambda term: xxhash64(chain, term) <= cutoff
        ),
    )


def compute_imatch_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    num_chains: int = 12,
    fractions: Sequence[float] = SUBSET_SHARES,
    keys: Sequence[str] = ("doc_id",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each document's ``keys`` and ``keep`` columns, lexicon term count ``n_terms`` and ``fingerprint``.

    The fingerprint joins signatures with ``-``: one for the full lexicon, then ``num_chains`` random subsets for each
    of the descending ``fractions``. A subset containing none of the document's terms has an empty signature.
    Texts with no lexicon terms, including null and empty texts, fall back to a hash of all their terms. Rows with
    the same keys and terms are deduplicated, other columns are ignored, and empty input returns no rows. Regrouping
    terms by the keys needs no shuffle if ``docs`` is partitioned by one of them and the lexicon is broadcast.
    """
    key_aliases = [f"key_{idx}" for idx in range(len(keys))]
    tokenized = docs.select(
        *(col(key).alias(name) for key, name in zip(keys, key_aliases)),
        struct(lit(0).alias("_present"), *keep).alias("kept"),
        _term_hashes().alias("terms"),
    ).withColumn("all_terms", xxhash64(sort_array("terms")))
    terms = tokenized.select(
        *key_aliases,
        "all_terms",
        "kept",
        posexplode_outer("terms").alias("place", "term"),
    )
    lookup = lexicon.select("term", col("term").alias("known_term"))
    joined = terms.join(
        broadcast(lookup) if lexicon.count() <= _BROADCAST_TERMS else lookup,
        "term",
        "left",
    )
    is_first = coalesce("place", lit(0)) == 0
    signatures = (
        joined.filter(is_first | isnotnull("known_term"))
        .select(
            *key_aliases,
            "all_terms",
            "known_term",
            when(is_first, col("kept")).alias("kept"),
        )
        .groupBy("all_terms", *key_aliases)
        .agg(
            first("kept", ignorenulls=True).alias("kept"),
            collect_list("known_term").alias("terms"),
        )
        .withColumn("terms", sort_array(array_distinct("terms")))
        .select(
            *key_aliases,
            "kept",
            size("terms").alias("n_terms"),
            array(F.hex(expr("if(size(terms) > 0, xxhash64(terms), all_terms)"))).alias(
                "signatures"
            ),
            array_repeat("terms", num_chains).alias("subsets"),
        )
    )
    for fraction in fractions:
        signatures = signatures.withColumn(
            "subsets", _subsample_terms(col("subsets"), fraction)
        )
        signatures = signatures.withColumn(
            "signatures", concat("signatures", transform("subsets", _signature))
        )
    return signatures.select(
        *(col(name).alias(key) for key, name in zip(keys, key_aliases)),
        *(col("kept")[name].alias(name) for name in keep),
        "n_terms",
        lower(concat_ws("-", "signatures")).alias("fingerprint"),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring subsets that are empty in both fingerprints."""
    left_signatures = split(left, "-")
    right_signatures = split(right, "-")
    matches = zip_with(
        left_signatures,
        right_signatures,
        lambda x, y: when((x != "") | (y != ""), x == y),
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(
        array_compact(matches)
    )
