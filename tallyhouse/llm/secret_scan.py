"""Detect credentials using known patterns and a compression-based novelty score.

An identifier such as ``readAccessToken`` consists of substrings found in the surrounding code or in
common identifiers, so a compressor with both in its dictionary needs few extra bytes to encode it.
A real secret is nearly incompressible.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.texts import map_texts

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "novel")

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
MIN_ASSIGNED_VALUE_LENGTH = 6
BARE_SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

# Keywords that may precede a secret.
SENSITIVE_WORDS = (
    "authorization auth bearer cookie credential key passphrase passwd password pwd salt secret "
    "session signature token"
).split()

# Common parts of identifiers, paths and placeholders.
IDENTIFIER_WORDS = """
    access account admin api application auth authentication authorization backend base bearer
    bucket buffer build builder cache callback certificate change changeme check client config
    configuration connection context controller cookie create credentials current data database
    decode default delete deploy development directory dummy enabled encode encrypted endpoint
    environment error example expired factory fetch field file filter format from generate get
    handler hash header here host http identifier index input insert instance internal item key
    length list load local localhost login manager master message method model name number object
    options output parameter parse password path placeholder private production profile properties
    provider public query read redacted refresh remote replace request required reset resource
    response result sample secret security server service session settings signature signing source
    staging storage store string system table temporary test timeout token type update user username
    validate value variable vault verify version with write your
""".split()

# A quoted string without whitespace (excluding URLs and patterns), or a run of characters commonly used in keys.
_CANDIDATE_PATTERN = re.compile(
    r"""(?<=["'])(?!\w+://)[!#-&(-\[\]-{}~]+(?=["'])|[A-Za-z0-9+/_-]+(?:\.[A-Za-z0-9+/_-]+)*=*"""
)
_UNPRONOUNCEABLE_PATTERN = re.compile(
    r"[^a-z./_=-]|[b-df-hj-np-tv-xz]{6}", re.ASCII | re.IGNORECASE
)
_CAMEL_CASE_PATTERN = re.compile("[a-z][A-Z]")
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Consonant clusters that can start or end a syllable in English and related languages.
_SYLLABLE_ONSET_PATTERN = "(?:[a-z]|[bcfgkp][lr]|[dtvw]r|[dstz]w|[cprstw]hr?|s[cpt]r|spl|s[cklmnpqt]|sch[lmnrw]?|[gk]n|p[fs])?"
_SYLLABLE_CODA_PATTERN = (
    "(?:[lmnrw]?(?:[bdglmnrtvwz]|[cfkpsx]t?|[cgpst]ht?|ck|[st]ch|tz|ff)s?)?"
)
_FIRST, _BETWEEN, _LAST = map(
    re.compile,
    (
        _SYLLABLE_ONSET_PATTERN,
        _SYLLABLE_CODA_PATTERN + _SYLLABLE_ONSET_PATTERN,
        _SYLLABLE_CODA_PATTERN,
    ),
)
_VOWELS_PATTERN = re.compile("[aeiouy]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    novelty: float | None = None


SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, value_start: int, novelty: double>>"


@dataclass(frozen=True)
class NoveltyConfig:
    """Candidate selection rules and thresholds for novelty detection.

    A candidate has at least ``min_length`` characters and starts within ``reach`` characters after a
    sensitive keyword or a previous finding, which covers multiline key blocks. It is reported if its
    marginal compressed size is at least ``min_ratio`` of its length. Long keys over a small alphabet do
    compress, so ``enough_bytes`` is sufficient if the ratio is at least ``min_long_ratio``. Unfamiliar words
    are also incompressible, so word-like candidates must cost at least ``bytes_per_word`` per word.
    """

    min_length: int = 12
    reach: int = 40
    surroundings: int = 2048
    min_ratio: float = 0.8
    enough_bytes: int = 32
    min_long_ratio: float = 0.45
    bytes_per_word: int = 18
    sensitive_words: tuple[str, ...] = tuple(SENSITIVE_WORDS)
    identifier_words: tuple[str, ...] = tuple(IDENTIFIER_WORDS)


def find_secrets(
    docs: DataFrame, novelty: NoveltyConfig = NoveltyConfig()
) -> DataFrame:
    """Add a ``secrets`` column of detected spans, as code point offsets with an exclusive end.

    Base spans are the leftmost non-overlapping matches of each pattern; a ``novel`` span is added
    only if they do not fully cover it. ``value_start`` is the offset of the secret value. Spans are
    sorted by start, with ties broken by ``KINDS`` order.

    Null and empty texts have no spans, and long texts are not truncated. Rows are scanned
    independently, so duplicate rows get identical spans and empty input returns no rows. Other
    columns are preserved, but an existing ``secrets`` column is overwritten.
    """
    return docs.withColumn(
        "secrets", map_texts(lambda texts: _Scanner(novelty).scan(texts), SPANS_SCHEMA)
    )


def redact_secrets(
    docs: DataFrame,
    novelty: NoveltyConfig = NoveltyConfig(),
    mask: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Mask each secret that ``find_secrets`` detects in ``text``, merging overlapping spans.

    All rows and columns are preserved. Rows without secrets, including null texts, are unchanged.
    For redacted rows, ``length_column`` is updated to the new character count.
    """

    def redact_batch(texts: pa.Array) -> list[str | None]:
        spans_by_row = _Scanner(novelty).scan(texts)
        return [
            _mask_spans(texts[row].as_py(), spans, mask) if spans else None
            for row, spans in enumerate(spans_by_row)
        ]

    redacted = map_texts(redact_batch, "string")
    length_update = (
        {length_column: F.coalesce(F.length(redacted), length_column)}
        if length_column
        else {}
    )
    return docs.withColumns({"text": F.coalesce(redacted, "text"), **length_update})


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _count_words(candidate: str) -> int:
    """Return the number of words in the candidate, or 0 if it is not word-like."""
    is_word_like = not _UNPRONOUNCEABLE_PATTERN.search(candidate) and 5 * len(
        _CAMEL_CASE_PATTERN.findall(candidate)
    ) < len(candidate)
    words = _WORD_PATTERN.findall(candidate) if is_word_like else []
    return (
        0
        if words == [candidate] and not _is_pronounceable(candidate.lower())
        else len(words)
    )


def _is_pronounceable(word: str) -> bool:
    """Return whether the word consists of plausible syllables.

    This is the only signal that distinguishes a single word from an all-letter key. It is not applied
    to the parts of a compound identifier, which may be abbreviations.
    """
    onset, *clusters = _VOWELS_PATTERN.split(word)
    return bool(
        clusters
        and _FIRST.fullmatch(onset)
        and _LAST.fullmatch(clusters[-1])
        and all(map(_BETWEEN.fullmatch, clusters[:-1]))
    )


class _Scanner:
    def __init__(self, novelty: NoveltyConfig):
        self.novelty = novelty
        keyword_pattern = "|".join(map(re.escape, novelty.sensitive_words))
        self.sensitive = re.compile(f"(?i:{keyword_pattern})s?(?![a-z])", re.ASCII)
        self.any_sign = "|".join(
            [
                f"(?i:{keyword_pattern}|{ASSIGNMENT_PATTERN.pattern})",
                *(p.pattern for p in BARE_SECRET_PATTERNS.values()),
            ]
        )
        case_variants = (
            f"_{word}_{word.title()}_{word.upper()}_-{word}-"
            for word in novelty.identifier_words
        )
        self.identifiers = "".join(case_variants).encode()
        self.parameters = zstandard.ZstdCompressionParameters.from_level(
            19,
            source_size=1 << 10,
            dict_size=1 << 14,
            min_match=3,
            write_content_size=False,
        )

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans in each text, using a fast regex prefilter to skip texts that cannot match."""
        needs_scan = pc.match_substring_regex(texts, self.any_sign).to_pylist()
        return [
            self._spans(texts[row].as_py()) if should_scan else []
            for row, should_scan in enumerate(needs_scan)
        ]

    def _spans(self, text: str) -> list[Span]:
        assignments = (
            match
            for match in ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= MIN_ASSIGNED_VALUE_LENGTH
        )
        spans = [Span("assign", *match.span(), match.start(2)) for match in assignments]
        for kind, pattern in BARE_SECRET_PATTERNS.items():
            spans += [
                Span(kind, *match.span(), match.start())
                for match in pattern.finditer(text)
            ]
        covered = bytearray(len(text))
        for span in spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        spans += self._novel_spans(text, covered)
        return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))

    def _novel_spans(self, text: str, covered: bytearray) -> Iterator[Span]:
        config, cursor, max_start = self.novelty, 0, 0
        match = None
        for keyword in self.sensitive.finditer(text):
            cursor = max(cursor, keyword.end())
            max_start = max(max_start, keyword.end() + config.reach)
            if not match or match.start() < cursor:
                match = _CANDIDATE_PATTERN.search(text, cursor)
            while match and match.start() <= max_start:
                start, cursor = match.span()
                length = cursor - start
                if length >= config.min_length and 0 in covered[start:cursor]:
                    marginal_bytes = self._marginal_bytes(text, start, cursor)
                    min_bytes = max(
                        config.min_long_ratio * length,
                        min(config.min_ratio * length, config.enough_bytes),
                    )
                    if marginal_bytes >= max(
                        min_bytes, config.bytes_per_word * _count_words(match[0])
                    ):
                        max_start = cursor + config.reach
                        yield Span(
                            "novel", start, cursor, start, marginal_bytes / length
                        )
                match = _CANDIDATE_PATTERN.search(text, cursor)
            if not match:
                return

    def _marginal_bytes(self, text: str, start: int, end: int) -> int:
        """Return the number of bytes the candidate adds to a compressed frame.

        Other occurrences are removed from the context so that it cannot compress against itself.
        """
        candidate = text[start:end]
        window_size = self.novelty.surroundings + end - start
        before = text[max(0, start - window_size) : start].replace(candidate, "")[
            -self.novelty.surroundings :
        ]
        after = text[end : end + window_size].replace(candidate, "")[
            : self.novelty.surroundings
        ]
        dictionary = zstandard.ZstdCompressionDict(
            self.identifiers + f"{after}\n{before}".encode(),
            zstandard.DICT_TYPE_RAWCONTENT,
        )
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=self.parameters
        ).compress
        # A prefix from the dictionary forces both frames to be compressed, so their header sizes cancel out.
        prefix = self.identifiers[:64]
        return len(compress(prefix + candidate.encode())) - len(compress(prefix))
