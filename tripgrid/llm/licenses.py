"""Detect the licenses declared in documents and score each document by how permissive they are.

A single Aho-Corasick automaton matches all notice phrases and identifier tags in one pass over a text's words. The
expression following a tag is parsed and evaluated. Scanning is a map-only operation and requires no shuffle.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Phrases therefore match
regardless of any punctuation, comment markers or line breaks between their words.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tripgrid.llm.license_expressions import Expression, parse_expression
from tripgrid.llm.texts import BATCH_BYTES, iter_bounded_slices

UNKNOWN = "unknown"


class LicenseFamily(NamedTuple):
    """A group of licenses treated as equivalent, with their score, identifier prefixes and notice phrases."""

    score: float
    identifiers: tuple[str, ...]
    phrases: tuple[str, ...]


# Common licenses by label. Default scores range from 0 (no reuse) to 1 (no conditions) and are not legal advice.
FAMILIES = {
    "public-domain": LicenseFamily(
        1.0,
        ("cc0", "unlicense"),
        ("cc0", "into the public domain", "to the public domain"),
    ),
    "mit": LicenseFamily(
        0.9,
        ("mit",),
        ("mit license", "mit licence", "permission is hereby granted, free of charge"),
    ),
    "bsd": LicenseFamily(
        0.9,
        ("bsd", "0bsd"),
        ("bsd license", "redistribution and use in source and binary forms"),
    ),
    "isc": LicenseFamily(0.9, ("isc",), ("isc license",)),
    "apache": LicenseFamily(
        0.9, ("apache",), ("apache license", "apache licence", "apache.org/licenses")
    ),
    "cc-by": LicenseFamily(
        0.8,
        ("cc-by",),
        ("cc by", "creative commons attribution", "creativecommons.org/licenses/by"),
    ),
    "mpl": LicenseFamily(0.7, ("mpl",), ("mozilla public license",)),
    "epl": LicenseFamily(0.7, ("epl",), ("eclipse public license",)),
    "lgpl": LicenseFamily(
        0.6,
        ("lgpl",),
        ("lesser general public license", "library general public license"),
    ),
    "cc-by-sa": LicenseFamily(
        0.4, ("cc-by-sa",), ("cc by-sa", "attribution-sharealike", "licenses/by-sa")
    ),
    "gfdl": LicenseFamily(0.4, ("gfdl",), ("gnu free documentation license",)),
    "gpl": LicenseFamily(
        0.4,
        ("gpl",),
        ("gnu general public license", "gnu general public licence", "gnu gpl"),
    ),
    "agpl": LicenseFamily(0.3, ("agpl",), ("affero general public license",)),
    "cc-by-nd": LicenseFamily(
        0.2, ("cc-by-nd",), ("cc by-nd", "attribution-noderivatives", "licenses/by-nd")
    ),
    "cc-by-nc": LicenseFamily(
        0.1, ("cc-by-nc",), ("cc by-nc", "attribution-noncommercial", "licenses/by-nc")
    ),
    "reserved": LicenseFamily(0.0, (), ("all rights reserved",)),
}

# Identifier prefixes of exceptions that waive some of a license's conditions.
EXCEPTIONS = (
    "autoconf",
    "bison",
    "classpath",
    "font",
    "gcc",
    "linux-syscall-note",
    "llvm",
)


class LicensePolicy(NamedTuple):
    """Configuration of the recognized licenses and their scores.

    `undecided` is the default score for unknown licenses and for texts that declare none. A known exception raises a
    license's score by `relief * (1 - score)`. Notices with a label in `reservations` apply only when the text names no
    license, because many license texts begin with such a notice.
    """

    families: Mapping[str, LicenseFamily] = FAMILIES
    exceptions: tuple[str, ...] = EXCEPTIONS
    reservations: tuple[str, ...] = ("reserved",)
    undecided: float = 0.5
    relief: float = 0.25


# Fields that hold a license expression in source headers, Python package metadata and SPDX documents.
_TAGS = (
    "spdx license identifier",
    "license expression",
    "packagelicensedeclared",
    "packagelicenseconcluded",
)
# The equivalent field in package manifests and front matter. Ambiguous, because it is also an ordinary word.
_LOOSE_TAGS = ("license", "licence")
_ASSIGNMENT = re.compile(rb"""["']?[ \t]*+[:=][ \t]*+["']?""")
_END_OF_VALUE = re.compile(rb"""[ \t]*+(?:["'\r\n]|\*/|-->|\Z)""")

# Words allowed between two alternative license notices, besides version numbers, and the maximum gap in words.
_CHOICE_WORDS = frozenset(
    b"a any at either later license licence of option or terms the under version your".split()
)
_VERSION = re.compile(rb"v?[0-9]+")
_LONGEST_CHOICE = 16

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_REST_OF_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]*")
_FOLDED = bytes(
    value if _WORD.match(bytes([value])) else ord(" ") for value in range(256)
).lower()

_NOTICE = pa.struct(
    {
        "word": pa.int64(),
        "phrase": pa.string(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)
_TAGGED = pa.struct(
    {
        "word": pa.int64(),
        "expression": pa.string(),
        "labels": pa.list_(pa.string()),
        "score": pa.float64(),
    }
)
_FINDINGS = pa.struct(
    {"n_words": pa.int64(), "notices": pa.list_(_NOTICE), "tags": pa.list_(_TAGGED)}
)


def scan_licenses(
    docs: DataFrame, policy: LicensePolicy = LicensePolicy()
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, detected `notices` and `tags`, their sorted `labels`, and its `score`.

    A notice has `word` (the zero-based index of its first word), `phrase`, `label` and `score`. Every occurrence is
    reported, including overlapping ones. A tag has `word`, `expression`, `labels` and `score`. A phrase inside an
    expression has a null score. A malformed expression is labeled unknown and gets the minimum score of its licenses,
    capped at `policy.undecided`. A plain `license` field counts as a tag only if its entire value is a well-formed
    expression with a known license. Notices joined by "or", as in "under the MIT License or the GNU GPL", each score
    at least as high as the best alternative. The document's score is the minimum over its notices and tags.

    Rows are scored independently on their text, including duplicates and rows with a null id. Null text is treated as
    empty. Long texts are scanned in full, one megabyte at a time, using memory for one copy plus the findings.
    """
    findings = docs.select(
        "doc_id", F.inline(F.array(_license_findings_column(policy)))
    )
    labels = F.array_sort(
        F.array_distinct(F.concat("notices.label", F.flatten("tags.labels")))
    )
    return findings.withColumns(
        {"labels": labels, "score": _score(F.col("notices"), F.col("tags"), policy)}
    )


def filter_by_license_score(
    docs: DataFrame, min_score: float = 0.5, policy: LicensePolicy = LicensePolicy()
) -> DataFrame:
    """Keep the rows of `docs` whose `scan_licenses` score is at least `min_score`."""
    findings = docs.select(
        F.struct("*").alias("row"), F.inline(F.array(_license_findings_column(policy)))
    )
    return findings.where(
        _score(F.col("notices"), F.col("tags"), policy) >= min_score
    ).select("row.*")


def _score(notices: Column, tags: Column, policy: LicensePolicy) -> Column:
    grants = F.filter(
        notices, lambda notice: ~notice["label"].isin(*policy.reservations)
    )
    min_grant_score = F.array_min(F.concat(grants["score"], tags["score"]))
    return F.coalesce(
        min_grant_score, F.array_min(notices["score"]), F.lit(policy.undecided)
    )


def _license_findings_column(policy: LicensePolicy) -> Column:
    @F.arrow_udf(from_arrow_type(_FINDINGS))
    def license_findings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(policy)
        for texts in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_bounded_slices(batch)
        ):
            yield pa.array(
                [scanner.scan(text or b"") for text in texts.to_pylist()], _FINDINGS
            )

    return license_findings(F.col("text").cast("string").cast("binary"))


class _LicenseScanner:
    """Aho-Corasick scanner for notices and tags. Matches on space-delimited words, decoded one character per byte."""

    def __init__(self, policy: LicensePolicy):
        families = policy.families.items()
        self.policy = policy
        self.automaton = ahocorasick.Automaton()
        self.most_words = 0
        self.label_of = {
            identifier.lower(): label
            for label, family in families
            for identifier in family.identifiers
        }
        tags = [(tag, None) for tag in _TAGS + _LOOSE_TAGS]
        for phrase, label in tags + [
            (notice_phrase, label)
            for label, family in families
            for notice_phrase in family.phrases
        ]:
            if words := phrase.encode().translate(_FOLDED).split():
                payloads = [
                    *self.automaton.get(_join_padded_words(words), []),
                    (len(words), phrase, label),
                ]
                self.automaton.add_word(_join_padded_words(words), payloads)
                self.most_words = max(self.most_words, len(words))
        self.automaton.make_automaton()

    def scan(
        self, text: bytes, chunk_bytes: int = BATCH_BYTES
    ) -> tuple[int, list[tuple], list[tuple]]:
        """Scan `text` in overlapping, word-aligned chunks and return the fields of `_FINDINGS`."""
        choices, tags, overlap_words, n_words, start, tagged_until, parsed_until = (
            _LicenseChoices(),
            [],
            [],
            0,
            0,
            0,
            0,
        )
        while start < len(text):
            end = _REST_OF_WORD.match(text, start + chunk_bytes).end()
            words = overlap_words + text[start:end].translate(_FOLDED).split()
            word_ends = None
            offset = n_words - len(overlap_words)
            for last_index, (length, phrase, label) in self._matches(
                words, len(overlap_words)
            ):
                first_index = offset + last_index + 1 - length
                if label is not None:
                    score = (
                        self.policy.families[label].score
                        if first_index >= tagged_until
                        else None
                    )
                    is_within_max_gap = 0 < first_index - choices.end <= _LONGEST_CHOICE
                    gap_words = (
                        words[choices.end - offset : first_index - offset]
                        if is_within_max_gap
                        else []
                    )
                    is_grant = (
                        score is not None and label not in self.policy.reservations
                    )
                    choices.add(
                        (first_index, phrase, label, score),
                        length,
                        is_grant,
                        _is_disjunction(gap_words),
                    )
                    continue
                word_ends = word_ends or [
                    word.end() for word in _WORD.finditer(text, start, end)
                ]
                # Never parse a byte twice; otherwise a line containing only tags would take quadratic time.
                tag_end = word_ends[last_index - len(overlap_words)]
                if tag_end > parsed_until and (
                    assignment := _ASSIGNMENT.match(text, tag_end)
                ):
                    expression = parse_expression(text, assignment.end())
                    raw_expression = text[assignment.end() : expression.end].strip()
                    parsed_until = expression.end
                    if phrase in _TAGS or self._is_whole_value(text, expression):
                        tags.append(
                            (
                                first_index,
                                raw_expression.decode(),
                                *self._judge(expression),
                            )
                        )
                        tagged_until = (
                            first_index + length + len(_WORD.findall(raw_expression))
                        )
            overlap_words, n_words, start = (
                words[-self.most_words - _LONGEST_CHOICE :],
                offset + len(words),
                end,
            )
        return n_words, choices.notices(), tags

    def _matches(
        self, words: list[bytes], n_overlap: int
    ) -> Iterator[tuple[int, tuple]]:
        """Yield `(last word index, payload)` for each match ending after the overlap, longest first on ties."""
        haystack, counted_until, last_index = _join_padded_words(words), 0, -1
        for end, payloads in self.automaton.iter(haystack):
            last_index, counted_until = (
                last_index + haystack.count(" ", counted_until, end),
                end,
            )
            if last_index >= n_overlap:
                yield from ((last_index, payload) for payload in payloads)

    def _is_whole_value(self, text: bytes, expression: Expression) -> bool:
        is_known = any(
            self._label(identifier) != UNKNOWN for identifier in expression.licenses()
        )
        return (
            expression.is_well_formed
            and is_known
            and bool(_END_OF_VALUE.match(text, expression.end))
        )

    def _judge(self, expression: Expression) -> tuple[list[str], float]:
        labels = {self._label(identifier) for identifier in expression.licenses()}
        if expression.is_well_formed:
            return sorted(labels), expression.evaluate(self._score, self._relieved)
        return sorted(labels | {UNKNOWN}), min(
            [self.policy.undecided, *map(self._score, expression.licenses())]
        )

    def _label(self, identifier: str) -> str:
        matching_prefixes = [
            prefix
            for prefix in self.label_of
            if _has_identifier_prefix(identifier, prefix)
        ]
        return (
            self.label_of[max(matching_prefixes, key=len)]
            if matching_prefixes
            else UNKNOWN
        )

    def _score(self, identifier: str) -> float:
        family = self.policy.families.get(self._label(identifier))
        return family.score if family else self.policy.undecided

    def _relieved(self, score: float, exception: str) -> float:
        is_known = any(
            _has_identifier_prefix(exception, prefix)
            for prefix in self.policy.exceptions
        )
        return score + is_known * self.policy.relief * (1 - score)


class _LicenseChoices:
    """Collects a text's notices. Overlapping grants merge into one option; options joined by "or" form one choice."""

    def __init__(self):
        self.found = []
        self.choices = []
        self.end = -_LONGEST_CHOICE - 1

    def add(
        self, notice: tuple, length: int, is_grant: bool, is_alternative: bool
    ) -> None:
        first_index, *_, score = notice
        if is_grant:
            if first_index < self.end:
                score = min(score, self.choices[-1].pop())
            elif not is_alternative:
                self.choices.append([])
            self.choices[-1].append(score)
            self.end = first_index + length
        self.found.append((notice, len(self.choices) - 1 if is_grant else None))

    def notices(self) -> list[tuple]:
        max_scores = list(map(max, self.choices))
        return [
            (
                notice
                if choice_index is None
                else (*notice[:-1], max(notice[-1], max_scores[choice_index]))
            )
            for notice, choice_index in self.found
        ]


def _is_disjunction(words: list[bytes]) -> bool:
    """Check whether the words between two notices make them alternatives. "Or later" only refers to versions."""
    all_allowed = all(
        word in _CHOICE_WORDS or _VERSION.fullmatch(word) for word in words
    )
    return all_allowed and words.count(b"or") > words.count(b"later")


def _join_padded_words(words: list[bytes]) -> str:
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _has_identifier_prefix(identifier: str, prefix: str) -> bool:
    """Check for `prefix` ending at a token boundary: `gpl` matches `gpl-2.0+` and `gplv3`, but not `gplus`."""
    next_chars = identifier[len(prefix) : len(prefix) + 2]
    return identifier.startswith(prefix) and (
        not next_chars[:1].isalpha() or bool(_VERSION.match(next_chars.encode()))
    )
