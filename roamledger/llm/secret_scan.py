"""Secret detection using regex patterns and a novelty score from Zstandard with an identifier dictionary.

Identifiers consist of words that occur nearby or are common in code, so they add few bytes when compressed with
their context. A random key adds about one byte per character. Such strings are reported when they closely follow
a keyword like "password" or "bearer".
"""

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from roamledger.llm.tasks import map_texts, slice_batches, sanitize_text
from roamledger.llm.words import SPLIT_ON_PUNCTUATION, split_words
from roamledger.session import distribute_package

_ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)

# Known secret formats as (pattern, minimum secret length). The last capture group is the secret.
_SECRET_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT, re.ASCII | re.IGNORECASE), 8),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}
_SENSITIVE_WORDS = "passw|passphrase|pwd|secret|token|key|credential|bearer|auth|signature|private|session|cookie"
_SENSITIVE = re.compile(_SENSITIVE_WORDS, re.ASCII | re.IGNORECASE)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")

# Exclude plain words: a long word in a language the dictionary does not cover compresses as poorly as a key.
_PLAIN_WORD = re.compile(r"[A-Za-z][a-z]+|[A-Z]+")

# Matches every text that has a finding. Arrow evaluates this prefilter much faster than Python.
_PREFILTER_PATTERN = f"(?i:{_SENSITIVE_WORDS})|AKIA|[0-9a-f]{{32}}"

# Sizes in characters: keyword lookback window, compression context on each side, and candidate chunk length.
_CONTEXT_CHARS = 48
_SURROUNDING_CHARS = 256
_PART_LENGTH = 32

_DICTIONARY_BYTES = 64 * 1024

# Words commonly used in identifiers.
_CODE_WORDS = """
access account address admin api application attribute authentication authorization bearer buffer builder cache
callback certificate change client config configuration connection content context controller cookie create
credential current data database decode default delete development directory encode encryption endpoint
environment error example exception expiration factory field file format from generate get handler header here
identifier index input insert instance internal invalid item key length list load local login manager message
method model module name number object option output parameter password path placeholder policy private process
production property provider public query read refresh replace repository request required reset resource
response result secret security server service session set setting signature source storage store string system
test timeout token type update user validate value variable verify version with write your
""".split()


class Span(NamedTuple):
    """A secret's ``[start, end)`` range in code points. Kind ``novel`` sets ``novelty``, in bytes per character.

    The full match starts ``lead`` code points before the secret: for kind ``assign``, at the matched name.
    """

    kind: str
    start: int
    end: int
    novelty: float | None = None
    lead: int = 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"], SPLIT_ON_PUNCTUATION)
        counts = pa.record_batch(
            {
                "word": words.vocabulary.cast(pa.string()),
                "uses": np.bincount(words.codes),
            }
        )
        yield counts.filter(pc.match_substring_regex(counts["word"], "^[a-z]{3,15}$"))


def train_identifier_dictionary(docs: DataFrame, max_words: int = 4_000) -> bytes:
    """Train a Zstandard dictionary on identifiers in common case styles, built from code and top corpus words.

    Words are counted over all documents and are shorter than any candidate, so a widely duplicated secret stays novel.
    """
    distribute_package(docs.sparkSession)
    word_counts_df = docs.select(sanitize_text()).mapInArrow(
        _count_words, "word string, uses long"
    )
    top_words_df = (
        word_counts_df.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(desc("uses"), "word")
        .limit(max_words)
    )
    words = [*top_words_df.toArrow()["word"].to_pylist() * 2, *_CODE_WORDS * 40]
    random.Random(0).shuffle(words)
    word_groups = (words[start : start + 3] for start in range(0, len(words), 3))
    samples = [
        f'{"_".join(group)} = {"".join(map(str.title, group))}("{"_".join(group).upper()}")'.encode()
        for group in word_groups
    ]
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=64, d=6, level=19
    ).as_bytes()


@lru_cache(maxsize=2)
def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content)
    dictionary.precompute_compress(level=19)
    return zstandard.ZstdCompressor(
        level=19, dict_data=dictionary, write_content_size=False
    )


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using a dictionary from ``train_identifier_dictionary``.

    Candidates scoring at least ``least_novelty`` bytes per character are reported as ``novel``.
    """

    dictionary: bytes
    least_novelty: float = 0.75

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that a span adds to its context.

        Other occurrences of the span are removed from the context and long spans are scored in chunks, since the
        compressor would otherwise match the span against itself.
        """
        compress = _build_compressor(self.dictionary).compress
        candidate = text[start:end]
        window_size = _SURROUNDING_CHARS + end - start
        before = text[max(0, start - window_size) : start].replace(candidate, "")[
            -_SURROUNDING_CHARS:
        ]
        after = text[end : end + window_size].replace(candidate, "")[
            :_SURROUNDING_CHARS
        ]
        context = (after + before).encode().rjust(_SURROUNDING_CHARS)
        baseline_size = len(compress(context))
        chunks = (
            candidate[offset : offset + _PART_LENGTH].encode()
            for offset in range(0, len(candidate), _PART_LENGTH)
        )
        return sum(
            len(compress(context + chunk)) - baseline_size for chunk in chunks
        ) / len(candidate)

    def spans(self, text: str) -> list[Span]:
        """Return all findings, sorted by start and then kind (assign, access, hex, novel). Kinds may overlap."""
        findings = [
            Span(
                kind,
                *match.span(pattern.groups),
                lead=match.start(pattern.groups) - match.start(),
            )
            for kind, (pattern, min_length) in _SECRET_PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[pattern.groups]) >= min_length
        ]
        for start, end in (match.span() for match in _CANDIDATE.finditer(text)):
            if _SENSITIVE.search(
                text, max(0, start - _CONTEXT_CHARS), start
            ) and not _PLAIN_WORD.fullmatch(text, start, end):
                novelty = self.novelty(text, start, end)
                if novelty >= self.least_novelty:
                    findings.append(Span("novel", start, end, novelty))
        return sorted(findings, key=lambda span: span.start)

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        return [
            self.spans(text.as_py()) if should_scan else []
            for text, should_scan in zip(texts, prefilter_mask)
        ]


def find_secrets(
    docs: DataFrame, scanner: SecretScanner, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``secrets``, an array of ``Span`` that is empty for null or empty text.

    Texts are scanned in full. Duplicate rows are preserved, and empty input produces no rows.
    """
    result_ddl = "secrets array<struct<kind: string, start: long, end: long, novelty: double, lead: long>>"
    return map_texts(docs, lambda texts: [scanner.scan(texts)], result_ddl, keep)


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start > cursor or not parts:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    keep: Sequence[str] = ("doc_id",),
    placeholder: str = "<SECRET>",
) -> DataFrame:
    """Return the ``keep`` columns, the redacted ``text`` and the number of findings as ``n_secrets``.

    Each run of overlapping findings is replaced by a single ``placeholder``.
    """

    def redact(texts: pa.Array) -> list:
        findings = scanner.scan(texts)
        redacted = [
            _redact_spans(text.as_py(), spans, placeholder) if spans else None
            for text, spans in zip(texts, findings)
        ]
        return [
            pc.coalesce(pa.array(redacted, texts.type), texts),
            list(map(len, findings)),
        ]

    return map_texts(docs, redact, "text string, n_secrets long", keep)
