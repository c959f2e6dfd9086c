"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random
import string
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket chunks component_id count digest ends findings fingerprint ids kept kept_0 key_0 keep_id lane "
    "length node offset piece place predicted recipe row score secrets shard start term terms toxic units words"
).split()


def vocabulary(size: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    syllables = [
        consonant + vowel
        for consonant in "bdfglmnrv"
        for vowel in ("a", "e", "i", "o", "u", "é")
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(size)]


WORDS = vocabulary(3_000)


def prose(chance: random.Random, words: int) -> str:
    """Generate synthetic text with skewed word frequencies, punctuation and line breaks."""
    sampled_words = (
        WORDS[int(len(WORDS) ** chance.random()) - 1] for _ in range(words)
    )
    return "".join(
        word + chance.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in sampled_words
    ).strip()


def apply_random_edits(chance: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        index = chance.randrange(len(words))
        words[index : index + chance.randint(0, 1)] = chance.choices(
            WORDS, k=chance.randint(0, 1)
        )
    return " ".join(words)


def lowered(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def make_edge_case_rows(
    long_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and long texts, null and duplicate IDs, duplicate rows and special characters."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (None, "a text without an id"),
        (-4, "One"),
        (-5, "one"),
        (
            -6,
            "ÉTÉ İ K ſ é 漢字\u3000かな。😀 a b \x00 \x1c <|endoftext|> it's 12,345.6!?\n\n x×y.",
        ),
        (-7, "twice the very same row"),
        (-7, "twice the very same row"),
        (-8, "one id"),
        (-8, "with two texts"),
        (-9, prose(random.Random(9), long_words)),
        (-10, "ab" * 3_000),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with all ``CONFLICTING_COLUMNS`` and a dotted column name."""
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return docs_df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


@cache
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def library_ids(path: str, text: str | None) -> list[int]:
    """Return reference token IDs by encoding the full text with the ``tokenizers`` library."""
    return _tokenizer(path).encode(text or "", add_special_tokens=False).ids
