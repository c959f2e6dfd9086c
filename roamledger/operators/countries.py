"""Resolve reported country names to three-letter ISO codes."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    coalesce,
    col,
    expr,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    translate,
    trim,
    when,
)

from roamledger.functions.text import sql_list
from roamledger.scaling import broadcast_if_small, skew_join
from roamledger.session import checkpointed, materialized

NOT_FOUND = "not found"
MAX_EDITS = 2

# Common abbreviations in country names.
ABBREVIATIONS = {
    "dem": "democratic",
    "fed": "federal",
    "is": "islands",
    "isl": "islands",
    "isle": "islands",
    "isles": "islands",
    "island": "islands",
    "rep": "republic",
    "st": "saint",
    "utd": "united",
    "n": "north",
    "s": "south",
    "e": "east",
    "w": "west",
}

# Words that never distinguish one country from another.
STOP_WORDS = ("and", "of", "the")

# Words for a form of government, which appear inconsistently in official country names.
GOVERNMENT_WORDS = (
    "commonwealth",
    "democratic",
    "federal",
    "federation",
    "former",
    "islamic",
    "kingdom",
    "peoples",
    "principality",
    "republic",
    "socialist",
    "state",
    "sultanate",
    "union",
)

# "south" and "north" are only two edits apart, but indicate different countries rather than a typo.
COMPASS_WORDS = ("north", "south", "east", "west")

# These qualifiers change which country a name refers to, so they are never dropped as noise.
_QUALIFIERS = (
    *COMPASS_WORDS,
    *(f"{word}ern" for word in COMPASS_WORDS),
    "new",
    "upper",
    "lower",
)

# Minimum length for a truncated word to match as a prefix.
_MIN_PREFIX_LENGTH = 4

# Minimum name length per edit for a fuzzy match, so that "XAB" is not treated as a typo of "XAF".
_CHARACTERS_PER_EDIT = 3.5

# Matching rules for free-form names, strictest first: (rule name, input column, reference column).
_RULES = (
    ("exact", "spelling", "spelling"),
    ("words", "words", "words"),
    ("core", "core", "core"),
    ("core", "core_words", "core_words"),
    ("initials", "words", "initials"),
)
_RULES_AFTER_REPAIR = (
    ("repaired", "words", "words"),
    ("repaired", "core_words", "core_words"),
)
_RULE_NAMES = (
    *(rule[0] for rule in _RULES),
    *["typo"] * MAX_EDITS,
    *(rule[0] for rule in _RULES_AFTER_REPAIR),
)

_REFERENCE_COLUMNS = ("iso3", "former", "accents")

# Maps accented Latin letters to their ASCII equivalents.
_ACCENT_FOLDING_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and unicodedata.normalize("NFD", letter)[0].isascii()
}


def _normalise_country_name() -> Column:
    return lower(trim("country"))


def with_country_code(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the ``iso3`` of each row's ``country``, ignoring case and surrounding spaces; "not found" if unknown."""
    normalised = df.withColumn("spelling", _normalise_country_name())
    country_code = when(col("country").isNotNull(), coalesce("iso3", lit(NOT_FOUND)))
    return normalised.join(
        broadcast_if_small(countries), "spelling", "left"
    ).withColumn("iso3", country_code)


def fuzzy_join_spellings(
    texts: DataFrame, reference: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Join each ``text`` to the ``reference`` rows whose ``spelling`` is within Levenshtein distance ``max_edits``.

    Each spelling is split into ``max_edits + 1`` segments. In a match, at least one is unchanged and shifted by
    at most ``max_edits`` positions, so an equi-join on segments finds every match without a cross join.
    The result may contain duplicate matches.
    """
    segment_start = f"INT(known_length * piece_no DIV {max_edits + 1})"
    segment_length = (
        f"INT(known_length * (piece_no + 1) DIV {max_edits + 1}) - {segment_start}"
    )

    def build_range_sql(centre_sql: str) -> str:
        return f"sequence(greatest({centre_sql} - {max_edits}, 0), {centre_sql} + {max_edits})"

    def explode_segments(
        df: DataFrame, text_column: str, known_length_sql: str, offsets_sql: str
    ) -> DataFrame:
        segments_sql = f"transform({offsets_sql}, place -> substring({text_column}, place + 1, {segment_length}))"
        return (
            df.selectExpr("*", f"{known_length_sql} AS known_length")
            .selectExpr("*", f"explode(sequence(0, {max_edits})) AS piece_no")
            .selectExpr("*", f"explode(array_distinct({segments_sql})) AS piece")
        )

    segment_index = explode_segments(
        reference, "spelling", "length(spelling)", f"array({segment_start})"
    )
    probes = explode_segments(
        texts,
        "text",
        f"explode({build_range_sql('length(text)')})",
        build_range_sql(segment_start),
    )
    return (
        skew_join(
            probes,
            broadcast_if_small(segment_index),
            ["known_length", "piece_no", "piece"],
            "inner",
        )
        .select(
            *texts.columns,
            *reference.columns,
            levenshtein("text", "spelling").alias("distance"),
        )
        .filter(col("distance") <= max_edits)
    )


def suggest_country_codes(names: DataFrame, countries: DataFrame) -> DataFrame:
    """Add each ``country``'s ``iso3`` and, if unmatched, the closest spelling's ``suggested_iso3`` and ``distance``."""
    names_with_codes = with_country_code(names, countries)
    unmatched = names_with_codes.filter(col("iso3") == NOT_FOUND).selectExpr(
        "spelling AS text"
    )
    suggestions = (
        fuzzy_join_spellings(unmatched, countries)
        .groupBy("text")
        .agg(F.min(struct("distance", "spelling", "iso3")).alias("best"))
        .selectExpr("text AS spelling", "best.iso3 AS suggested_iso3", "best.distance")
    )
    return names_with_codes.join(suggestions, "spelling", "left").drop("spelling")


def _tokenize_name(spelling: Column) -> Column:
    """Split a lower-case name into tokens, stripping accents and punctuation."""
    unaccented = translate(
        spelling,
        "".join(_ACCENT_FOLDING_MAP) + "'’",
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    without_dots_in_initials = regexp_replace(
        unaccented, r"\p{M}|(?<=\b\p{L})\.(?=\p{L}\b)", ""
    )
    return regexp_extract_all(without_dots_in_initials, lit(r"[\p{L}\p{N}]+"), 0)


def _with_name_forms(names: DataFrame) -> DataFrame:
    """Add the ``tokens`` of ``spelling`` and its normalised forms for matching. ``core`` omits ``GOVERNMENT_WORDS``."""
    abbreviation_map_sql = (
        "map(" + sql_list(word for pair in ABBREVIATIONS.items() for word in pair) + ")"
    )
    expanded_tokens_sql = f"transform(tokens, token -> coalesce(try_element_at({abbreviation_map_sql}, token), token))"
    return (
        names.withColumn("tokens", _tokenize_name(col("spelling")))
        .withColumn(
            "tokens",
            expr(f"array_except({expanded_tokens_sql}, array({sql_list(STOP_WORDS)}))"),
        )
        .selectExpr(
            *names.columns,
            "tokens",
            "array_join(array_sort(tokens), ' ') AS words",
            f"array_join(array_except(array_sort(tokens), array({sql_list(GOVERNMENT_WORDS)})), ' ') AS core_words",
            f"array_join(array_except(tokens, array({sql_list(GOVERNMENT_WORDS)})), '') AS core",
            "IF(size(tokens) > 1, array_join(transform(tokens, token -> left(token, 1)), ''), '') AS initials",
        )
    )


def _extract_accented_letters(name_column: str) -> Column:
    """Extract a name's distinct accented letters, since some country names differ only in their accents."""
    return array_sort(
        array_distinct(
            regexp_extract_all(lower(name_column), lit(r"[\p{L}&&[^a-z]]"), 0)
        )
    )


def _find_plausible_typos(texts: DataFrame, reference: DataFrame) -> DataFrame:
    compass_words_sql = f"array({sql_list(COMPASS_WORDS)})"
    return (
        fuzzy_join_spellings(texts, reference)
        .filter(
            f"distance > 0 AND distance * {_CHARACTERS_PER_EDIT} <= least(length(text), length(spelling))"
        )
        .filter(
            f"forall({compass_words_sql}, word -> contains(spelling, word) OR NOT contains(text, word))"
        )
    )


def _select_best_match(
    candidates: DataFrame, key_column: str, value_column: str, *rank_columns: str
) -> DataFrame:
    """Return a ``best`` struct per key: the minimum rank, its smallest value, and whether that value is ``unique``."""
    return (
        candidates.groupBy(key_column, *rank_columns)
        .agg(
            F.min(value_column).alias(value_column),
            (F.min(value_column) == F.max(value_column)).alias("unique"),
        )
        .groupBy(key_column)
        .agg(F.min(struct(*rank_columns, value_column, "unique")).alias("best"))
    )


def _repair_names(input_names: DataFrame, reference: DataFrame) -> DataFrame:
    """Correct names against the reference vocabulary: complete prefixes, fix typos and drop unmatched tokens."""
    vocabulary = reference.selectExpr(
        f"explode(concat(tokens, array({sql_list(_QUALIFIERS)}))) AS spelling"
    ).distinct()
    tokens = input_names.selectExpr("country", "explode(tokens) AS text")
    prefix_lengths_sql = f"explode(sequence(least({_MIN_PREFIX_LENGTH}, length(spelling)), length(spelling))) AS letters"
    prefixes = vocabulary.selectExpr("*", prefix_lengths_sql).selectExpr(
        "left(spelling, letters) AS text",
        "spelling",
        "INT(letters < length(spelling)) AS doubt",
    )
    typos = _find_plausible_typos(tokens.select("text").distinct(), vocabulary)
    candidates = prefixes.union(typos.selectExpr("text", "spelling", "1 + distance"))
    matched_tokens = skew_join(
        tokens,
        _select_best_match(candidates, "text", "spelling", "doubt"),
        ["text"],
        "inner",
    )
    spelling_sql = (
        "concat_ws(' ', collect_list(IF(best.unique, best.spelling, text))) AS spelling"
    )
    return _with_name_forms(matched_tokens.groupBy("country").agg(expr(spelling_sql)))


def _join_on_name_forms(
    input_names: DataFrame,
    reference: DataFrame,
    rules: tuple[tuple[str, str, str], ...],
) -> DataFrame:
    def unpivot_forms(df: DataFrame, form_index: int, *id_columns: str) -> DataFrame:
        first_rule_no = _RULE_NAMES.index(rules[0][0])
        stack_args = ", ".join(
            f"{rule_no}, {rule[form_index]}"
            for rule_no, rule in enumerate(rules, first_rule_no)
        )
        return df.selectExpr(
            *id_columns, f"stack({len(rules)}, {stack_args}) AS (rule_no, form)"
        ).filter("form != ''")

    matches = unpivot_forms(input_names, 1, "country").join(
        broadcast_if_small(unpivot_forms(reference, 2, *_REFERENCE_COLUMNS)),
        ["rule_no", "form"],
    )
    return matches.drop("form")


def match_country_names(
    names: DataFrame, countries: DataFrame, former_names: DataFrame | None = None
) -> DataFrame:
    """Add ``iso3``, ``matched_by`` and ``by_former_name`` to distinct free-form ``country`` names.

    Rules apply from strictest to loosest: ``exact``; ``words`` (ignores word order, accents, punctuation and
    abbreviations); ``core`` (ignores the form of government); ``initials``; ``typo`` (closest core by edit distance);
    ``repaired`` (corrects each token and drops unmatched ones). The first matching rule takes precedence. Ties
    prefer current names over ``former_names``, then names with the same accents. If several countries remain,
    for example after a country has split, the name is ``ambiguous``.
    """
    spellings = countries.selectExpr("spelling", "iso3", "false AS former")
    if former_names is not None:
        spellings = spellings.union(
            former_names.selectExpr("lower(trim(former_name))", "iso3", "true")
        )
    reference = materialized(
        _with_name_forms(
            spellings.withColumn("accents", _extract_accented_letters("spelling"))
        )
    )
    input_names = checkpointed(
        _with_name_forms(names.withColumn("spelling", _normalise_country_name()))
    )
    reference_cores = reference.selectExpr("core AS spelling", *_REFERENCE_COLUMNS)
    typos = _find_plausible_typos(
        input_names.selectExpr("country", "core AS text"), reference_cores
    )
    candidates = (
        typos.selectExpr(
            "country", f"{len(_RULES) - 1} + distance AS rule_no", *_REFERENCE_COLUMNS
        )
        .unionByName(_join_on_name_forms(input_names, reference, _RULES))
        .unionByName(
            _join_on_name_forms(
                _repair_names(input_names, reference), reference, _RULES_AFTER_REPAIR
            )
        )
        .withColumn(
            "unconfirmed",
            (size("accents") == 0)
            | (col("accents") != _extract_accented_letters("country")),
        )
    )
    best_matches = _select_best_match(
        candidates, "country", "iso3", "rule_no", "former", "unconfirmed"
    )
    return input_names.join(best_matches, "country", "left").selectExpr(
        *names.columns,
        f"IF(best.unique, best.iso3, '{NOT_FOUND}') AS iso3",
        f"""CASE
            WHEN best IS NULL THEN 'none'
            WHEN NOT best.unique THEN 'ambiguous'
            ELSE get(array({sql_list(_RULE_NAMES)}), best.rule_no)
        END AS matched_by""",
        "best.former IS TRUE AS by_former_name",
    )


def extract_new_spellings(matched_names: DataFrame) -> DataFrame:
    """Return the names that ``match_country_names`` resolved by a non-exact rule, as rows for the spelling lookup table."""
    resolved = matched_names.filter(f"matched_by != 'exact' AND iso3 != '{NOT_FOUND}'")
    return resolved.select(
        _normalise_country_name().alias("spelling"), "iso3"
    ).distinct()
