"""Select landed files to load: file name validation, deduplication by content hash, and the file registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    left,
    lit,
    rlike,
    split,
    struct,
    when,
)

from roamledger.functions.ids import stable_uuid
from roamledger.scaling import (
    broadcast_if_few_keys,
    broadcast_if_small,
    broadcast_if_bounded,
    skew_join,
)
from roamledger.session import save_with_metrics
from roamledger.sources.landing import HASH_COLUMN

_FILE_METADATA_COLUMNS = ("file_id", "org_name", "file_name", "landed_at", "file_size")
_FIRST_KNOWN_COPY = "status = 'known' AND first_copy"


def with_source_settings(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Return files from known sources with ``skip_rows`` and the owner, short code and role parsed from the name."""
    tokens = split("file_name", "_")
    owner = get(tokens, col("owner_token"))
    short_code = left(get(tokens, col("pmn_token")), col("pmn_length"))
    role = (
        when(rlike("file_name", "home_pattern"), "home")
        .when(rlike("file_name", "visiting_pattern"), "visiting")
        .otherwise("unknown")
    )
    return files.join(broadcast_if_small(sources), "org_name").select(
        *files.columns,
        "skip_rows",
        when(owner != "", owner).alias("owner_pmn"),
        coalesce(short_code, lit("")).alias("pmn_code"),
        role.alias("file_type"),
    )


def deduplicate_registry(registry: DataFrame) -> DataFrame:
    """Return the earliest registration for each content hash, with its number of ``registrations``."""
    other_cols = [
        name
        for name in registry.columns
        if name not in (HASH_COLUMN, "uploaded_at", "file_uuid")
    ]
    return (
        registry.groupBy(HASH_COLUMN)
        .agg(
            F.min(struct("uploaded_at", "file_uuid", *other_cols)).alias("first"),
            count("*").alias("registrations"),
        )
        .select(HASH_COLUMN, "first.*", "registrations")
    )


def with_rejection_reason(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Add a ``rejection`` reason for files with an unknown source or invalid name; null otherwise."""
    rejection = r"""CASE
        WHEN file_pattern IS NULL THEN 'no_source'
        WHEN NOT file_name RLIKE r'(?i)\.csv\z' THEN 'not_csv'
        WHEN NOT file_name RLIKE r'\A(?:' || file_pattern || ')' THEN 'name_mismatch'
    END AS rejection"""
    return files.join(broadcast_if_small(sources), "org_name", "left").selectExpr(
        *files.columns, rejection
    )


def _get_first_file_per_hash(
    hashed_files: DataFrame, file_count: int, registry: DataFrame
) -> DataFrame:
    """Return the earliest valid file and the earliest registered ``file_uuid`` for each incoming content hash."""
    arrivals = hashed_files.filter("rejection IS NULL").selectExpr(
        HASH_COLUMN, "struct(landed_at, file_id) AS arrival"
    )
    registered = skew_join(
        registry,
        broadcast_if_few_keys(hashed_files.select(HASH_COLUMN), file_count),
        [HASH_COLUMN],
        "left_semi",
    )
    registrations = registered.selectExpr(
        HASH_COLUMN, "struct(uploaded_at, file_uuid) AS registration"
    )
    return (
        arrivals.unionByName(registrations, allowMissingColumns=True)
        .groupBy(HASH_COLUMN)
        .agg(
            expr("min(arrival).file_id AS first_file_id"),
            expr("min(registration).file_uuid AS file_uuid"),
        )
    )


def classify_files(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Assign each file a ``status`` from its ``rejection`` and content hash; at most one file per hash is ``new``.

    Files that pass the name and size checks also get the ``file_uuid`` for their hash, registered or not,
    and ``first_copy``, which is true for the earliest file per hash. File contents are never shuffled.
    """
    rejection = (
        f"coalesce(rejection, IF({HASH_COLUMN} IS NULL, 'empty', NULL)) AS rejection"
    )
    hashed_files, file_count = save_with_metrics(
        files.selectExpr(*_FILE_METADATA_COLUMNS, HASH_COLUMN, rejection)
    )
    status = """CASE
        WHEN rejection IS NOT NULL THEN rejection
        WHEN file_uuid IS NOT NULL THEN 'known'
        WHEN file_id != first_file_id THEN 'duplicate'
        ELSE 'new'
    END"""
    is_valid = col("rejection").isNull()
    return skew_join(
        hashed_files,
        broadcast_if_bounded(
            _get_first_file_per_hash(hashed_files, file_count, registry), file_count
        ),
        [HASH_COLUMN],
    ).select(
        *_FILE_METADATA_COLUMNS,
        HASH_COLUMN,
        expr(status).alias("status"),
        when(is_valid, coalesce("file_uuid", stable_uuid("file", HASH_COLUMN))).alias(
            "file_uuid"
        ),
        (is_valid & (col("file_id") == col("first_file_id"))).alias("first_copy"),
    )


def get_new_registrations(classified_files: DataFrame) -> DataFrame:
    """Return the registry rows to append for files classified as new."""
    return classified_files.filter("status = 'new'").selectExpr(
        "file_uuid", HASH_COLUMN, "landed_at AS uploaded_at", "org_name"
    )


def _get_loaded_registrations(
    known_files: DataFrame, registry: DataFrame, monthly: DataFrame
) -> DataFrame:
    registrations = skew_join(
        registry, known_files.select(HASH_COLUMN), [HASH_COLUMN], "left_semi"
    )
    return registrations.join(
        monthly.select("file_uuid").distinct(), "file_uuid", "left_semi"
    )


def find_unloaded_registered_files(
    classified_files: DataFrame, registry: DataFrame, monthly: DataFrame
) -> DataFrame:
    """Return the first copy of each registered file that has no monthly rows under any of its registrations."""
    known_files = classified_files.filter(_FIRST_KNOWN_COPY)
    return known_files.join(
        _get_loaded_registrations(known_files, registry, monthly)
        .select(HASH_COLUMN)
        .distinct(),
        HASH_COLUMN,
        "left_anti",
    )


def find_loaded_registered_files(
    classified_files: DataFrame, registry: DataFrame, monthly: DataFrame
) -> DataFrame:
    """Return the first copy of each loaded file, with the UUID of its earliest registration that has monthly rows."""
    known_files = classified_files.filter(_FIRST_KNOWN_COPY)
    earliest_loaded = deduplicate_registry(
        _get_loaded_registrations(known_files, registry, monthly)
    )
    return known_files.drop("file_uuid").join(
        earliest_loaded.select(HASH_COLUMN, "file_uuid"), HASH_COLUMN
    )
