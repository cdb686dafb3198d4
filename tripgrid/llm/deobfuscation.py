"""Normalize leetspeak, inserted spacing and repeated letters with noisy-channel decoding.

The channel model defines the possible obfuscations of a word and their costs. The source model is a character n-gram
language model trained on the whole corpus. Each ambiguous span of text is expanded into a lattice, and the Viterbi
algorithm selects the candidate with the lowest combined cost. Unambiguous text is only case-folded.

Any repeated letter may be an obfuscation, as may any run of spaces between words or word fragments. Spans end at gaps
that the best path is guaranteed to keep. Plain numbers and trailing punctuation are left unchanged.

Very long texts are scanned for spans in overlapping chunks. A very long span is decoded in one pass over a streamed
lattice, with surviving paths compacted into strings, so memory usage stays within a few copies of the text.
"""

import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from io import StringIO
from itertools import chain, islice
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.arrays import concat_ranges
from tripgrid.llm.texts import BATCH_BYTES, iter_bounded_batches, iter_bounded_slices

# Maps each leetspeak digit or special character to the letters it commonly replaces.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = "*-._~"

# Channel costs, in nats.
_SUBSTITUTION = 2.0
_STRAY_SIGN = 7.0
_PUNCTUATION = 1.0
_REPETITION = 3.0
_SPACED_OUT, _SPLIT_WORD = 0.5, 4.0
# Normal spelling also has double letters, so a repeat in a plain-looking word is an obfuscation with probability
# 1/1000. Out-of-vocabulary (OOV) words get the same prior. The model cannot score them, so they are left unchanged.
# Codes, ordinals and compounds, such as mp3, 3rd and e-mail, can also be treated as OOV.
_PLAIN_DOUBLE = _FOREIGN_WORD = log(1000)

# The model's alphabet is a word boundary, a-z, and a few hash buckets shared by all other letters.
_ORDER, _N_SYMBOLS, _N_OTHER = 4, 32, 5
_N_CONTEXTS = _N_SYMBOLS ** (_ORDER - 1)

_LETTER = r"[a-z\x{C0}-\x{1FFF}]"
_SIGNS = re.escape("".join(LEET))
_GAPS = re.escape(SEPARATORS)
_SINGLE = rf"(?:{_LETTER}|[0-9!$@])"
_SPACED = rf"(?:^|[^\pL\pN])(?:{_SINGLE}[ {_GAPS}]+){{2,}}{_SINGLE}(?:[^\pL\pN]|$)"
_DISGUISES = (
    rf"[{_SIGNS}]{_LETTER}",
    rf"{_LETTER}[0-9$+@]",
    rf"{_LETTER}[{_GAPS}]+{_LETTER}",
)
# Matches regions where digits, special characters and separators may be part of a word.
_SIGNED = rf"{_SPACED}|\S*(?:{'|'.join(_DISGUISES)})\S*"
_UNITS = re.compile(
    r"(?P<undoubted>(?:([a-zß-öø-ÿ])(?!\2)){1,12})|([^\W\d_])\3*+| +|.", re.DOTALL
)
_REPEATS = re.compile(r"(?<=([^\W\d_]| ))\1++")
_GAP_OF_SINGLES = re.compile(
    rf"(?<![^\W_].)(?<=[^ {_GAPS}])[ {_GAPS}]+(?=[^ {_GAPS}](?![^\W_]))"
)
_WORDS_AND_GAPS = re.compile(" +|[^ ]+")
_PADDED = re.compile(r"(.)\1(?:\1|(.)\2(.)\3)")
_NAME = re.compile(r"[^\W_]++(?:-[^\W_]++)?[.!]?")
_GAPS_AT_ONCE = 2**13
_STEPS_AT_ONCE = 2**12
_LONGEST_REMEMBERED = 256
_SLAB, _MARGIN = BATCH_BYTES, 2**12


class CharacterModel(NamedTuple):
    """A fixed-size character 4-gram model: the cost in nats of each symbol given the previous three in its word."""

    costs: np.ndarray

    @staticmethod
    def fit(docs: DataFrame, smoothing: float = 4.0) -> "CharacterModel":
        """Train on the full `text` of every row, smoothing each n-gram order towards the next lower order."""

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(_N_CONTEXTS * _N_SYMBOLS, np.int64)
            for batch in iter_bounded_batches(batches):
                casefolded = " ".join(
                    [" " * _ORDER, *batch["text"].to_pylist(), ""]
                ).casefold()
                for start in range(_ORDER - 1, len(casefolded), _SLAB):
                    code_points = np.frombuffer(
                        casefolded[start + 1 - _ORDER : start + _SLAB].encode(
                            "utf-32-le"
                        ),
                        "<u4",
                    )
                    counts += np.bincount(
                        _encode_ngrams(symbol_table.take(code_points, mode="clip")),
                        minlength=len(counts),
                    )
            observed = np.flatnonzero(counts[1:]) + 1
            yield pa.record_batch({"gram": observed, "count": counts[observed]})

        symbol_table = _build_symbol_table()[: 2**16]
        texts_df = docs.select(F.col("text").cast("string")).dropna()
        totals = (
            texts_df.mapInArrow(count_ngrams, "gram long, count long")
            .groupBy("gram")
            .sum("count")
            .toArrow()
        )
        counts = np.zeros((_N_SYMBOLS,) * _ORDER)
        counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
        probs = 1 / _N_SYMBOLS
        for n_marginalized in reversed(range(_ORDER)):
            order_counts = counts.sum(axis=tuple(range(n_marginalized)))
            probs = (order_counts + smoothing * probs) / (
                order_counts.sum(axis=-1, keepdims=True) + smoothing
            )
        costs = -np.log(probs).astype(np.float32).ravel()
        # Consecutive word boundaries count as one.
        costs[0] = 0
        return CharacterModel(costs)

    def restored(self, text: Column) -> Column:
        """Return the most likely deobfuscated text, case-folded. Nulls become empty strings."""

        @F.arrow_udf("string")
        def restore(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self.restore_batches(batches)

        return restore(text.cast("string"))

    def restore_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield the deobfuscated texts in input order, in size-bounded batches."""
        cached_decode = lru_cache(2**15)(self.decode)
        symbol_table = _build_symbol_table()
        for texts in (
            batch[rows] for batch in batches for rows in iter_bounded_slices(batch)
        ):
            casefolded = [
                (text or "").casefold().replace("\0", " ") for text in texts.to_pylist()
            ]
            joined = "\0".join(casefolded)
            output = StringIO()
            cursor = 0
            span_bounds = memoryview(self._stretches(casefolded, symbol_table))
            for start, end in zip(span_bounds[::2], span_bounds[1::2]):
                decode = (
                    cached_decode if end - start <= _LONGEST_REMEMBERED else self.decode
                )
                output.write(joined[cursor:start] + decode(joined[start:end]))
                cursor = end
            output.write(joined[cursor:])
            yield pa.array(
                output.getvalue().split("\0")[: len(casefolded)], pa.string()
            )

    def decode(self, stretch: str) -> str:
        """Return the lowest-cost decoding of a span of whole words. Viterbi states are n-gram contexts."""
        costs, paths = memoryview(self.costs), {0: (0.0, None)}
        word = ""
        word_start_state = paths[0]
        steps = chain(build_lattice(stretch), [[(" ", 0.0)]])
        while step_batch := list(islice(steps, _STEPS_AT_ONCE)):
            for candidates in step_batch:
                next_paths, original = {}, candidates[0][0]
                for letters, channel_cost in candidates:
                    if letters < "\u0100":
                        symbols = letters.encode("latin-1").translate(_LATIN_SYMBOLS)
                    else:
                        symbols = bytes([_char_to_symbol(letters[0])]) * len(letters)
                    for context, (cost, path) in paths.items():
                        cost += channel_cost
                        for symbol in symbols:
                            ngram = context * _N_SYMBOLS + symbol
                            cost, context = cost + costs[ngram], (
                                ngram % _N_CONTEXTS if symbol else 0
                            )
                        if context not in next_paths or cost < next_paths[context][0]:
                            next_paths[context] = cost, (path, letters)
                paths = next_paths
                if original[0] == " ":
                    oov_cost = (
                        word_start_state[0]
                        + _FOREIGN_WORD
                        + (len(word) + 1) * log(_N_SYMBOLS)
                    )
                    if oov_cost < paths[0][0] and _may_be_foreign(word):
                        paths[0] = oov_cost, ((word_start_state[1], word), original)
                    word, word_start_state = "", paths[0]
                else:
                    word += original
            if len(step_batch) == _STEPS_AT_ONCE:
                paths = {
                    context: (cost, _compact_path(path))
                    for context, (cost, path) in paths.items()
                }
        path, backtrace = paths[0][1], []
        while path:
            path, letters = path
            backtrace.append(letters)
        return "".join(reversed(backtrace))[:-1]

    def _stretches(self, texts: list[str], symbol_table: np.ndarray) -> np.ndarray:
        """Return alternating start and end offsets of the spans to decode, in the texts joined by one character."""
        if len(texts) == 1:
            masks = np.zeros((2, len(texts[0]) + 2), bool)
            for start in range(0, len(texts[0]), _SLAB):
                window_start = max(start - _MARGIN, 0)
                end = min(start + _SLAB, len(texts[0]))
                window_masks = self._masks(
                    [texts[0][window_start : end + _MARGIN]], symbol_table
                )
                masks[:, 1 + start : 1 + end] = window_masks[
                    :, 1 + start - window_start : 1 + end - window_start
                ]
        else:
            masks = self._masks(texts, symbol_table)
        spans = _find_true_runs(masks[0])
        return spans[np.logical_or.reduceat(masks[1], spans[:, 0])].ravel() - 1

    def _masks(self, texts: list[str], symbol_table: np.ndarray) -> np.ndarray:
        """Return masks of possible word characters and of ambiguous characters. A newline precedes each text."""
        marked = pc.replace_substring_regex(
            pa.array(texts, pa.string()), _SIGNED, "\0\\0\0"
        ).to_pylist()
        code_points = np.frombuffer(
            "\n".join(["", *marked, "\n"]).encode("utf-32-le"), "<u4"
        )
        is_marker = code_points == 0
        code_points = code_points[~is_marker]
        is_special = np.logical_xor.accumulate(is_marker)[~is_marker]
        symbols = symbol_table.take(code_points)
        is_repeat = code_points == np.roll(code_points, 1)
        is_special[is_special] = np.isin(
            code_points[is_special], [*map(ord, [*LEET, *SEPARATORS])]
        )
        in_word = is_special | (symbols > 0)
        is_ambiguous = is_special | is_repeat & (symbols > 0)
        gaps = _find_true_runs(code_points == ord(" "))
        gaps = gaps[in_word[gaps[:, 0] - 1] & in_word[gaps[:, 1]]]
        starts, ends = gaps[
            self._may_close(symbols, is_repeat, is_special, gaps[:, 0])
        ].T
        space_indices = concat_ranges(starts, ends - starts)
        in_word[space_indices] = is_ambiguous[space_indices] = True
        return np.stack([in_word, is_ambiguous])

    def _may_close(
        self,
        symbols: np.ndarray,
        is_repeat: np.ndarray,
        is_special: np.ndarray,
        gap_starts: np.ndarray,
    ) -> np.ndarray:
        """Return a mask that is False for gaps that cost less to keep than to remove under every possible decoding."""
        run_starts = np.flatnonzero(~is_repeat | is_special)
        gap_runs = np.searchsorted(run_starts, gap_starts)
        run_lengths = np.diff(run_starts, append=len(symbols))
        runs = _CharacterRuns(
            symbols[run_starts],
            run_lengths,
            is_special[run_starts],
            np.zeros(len(run_starts), bool),
        )
        runs.is_gap[gap_runs] = True
        # Gaps between single letters are cheap to remove.
        is_ambiguous = (runs.symbols[gap_runs - 2] == 0) & (
            runs.symbols[gap_runs + 2] == 0
        )
        for offset in range(0, len(gap_runs), _GAPS_AT_ONCE):
            batch = gap_runs[offset : offset + _GAPS_AT_ONCE]
            batch_ambiguous = is_ambiguous[offset : offset + _GAPS_AT_ONCE]
            left_gap_ids, left_ngrams, has_special_left = runs.readings_beside(
                batch, -1
            )
            right_gap_ids, right_ngrams, has_special_right = runs.readings_beside(
                batch, 1
            )
            counts = np.bincount(right_gap_ids, minlength=len(batch))
            left = np.repeat(np.arange(len(left_gap_ids)), counts[left_gap_ids])
            right = np.argsort(right_gap_ids, kind="stable")[
                concat_ranges(
                    (np.cumsum(counts) - counts)[left_gap_ids], counts[left_gap_ids]
                )
            ]
            batch_ambiguous[
                left_gap_ids[
                    left[
                        self._saved_by_joining(left_ngrams[left], right_ngrams[right])
                        >= _SPLIT_WORD
                    ]
                ]
            ] = True
            batch_ambiguous |= has_special_left | has_special_right
        return is_ambiguous

    def _saved_by_joining(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Return the model cost saved by removing the boundary between each context and the next three symbols."""
        joined, split, savings = (
            before,
            0,
            self.costs[before * _N_SYMBOLS].astype(float),
        )
        for power in reversed(range(_ORDER - 1)):
            symbols = after // _N_SYMBOLS**power % _N_SYMBOLS
            joined, split = joined * _N_SYMBOLS + symbols, split * _N_SYMBOLS + symbols
            savings = savings + self.costs[split] - self.costs[joined]
            joined, split = (
                ngrams % _N_CONTEXTS * (symbols > 0) for ngrams in (joined, split)
            )
        return savings


class _CharacterRuns(NamedTuple):
    """A run-length encoded text. The last run is a word boundary, which also precedes the first by wraparound."""

    symbols: np.ndarray
    lengths: np.ndarray
    signed: np.ndarray
    is_gap: np.ndarray

    def readings_beside(
        self, places: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gap index and n-gram of each candidate trigram on one side of the given gaps.

        The third array flags the gaps whose candidates reach a leetspeak character or separator.
        """
        gap_ids = np.arange(len(places))
        has_special = np.zeros(len(places), bool)
        completed = []
        ngrams = np.zeros_like(gap_ids)
        places = places + step
        n_consumed = np.ones_like(gap_ids)
        for n_read in range(1, _ORDER):
            has_special[gap_ids[self.signed[places]]] = True
            symbols = self.symbols[places].astype(np.int64)
            ngrams = ngrams + symbols * _N_SYMBOLS ** (
                n_read - 1 if step < 0 else _ORDER - 1 - n_read
            )
            if n_read == _ORDER - 1:
                break
            ended = np.flatnonzero(symbols == 0)
            active = np.flatnonzero(symbols)
            completed.append((gap_ids[ended], ngrams[ended]))
            repeating = active[n_consumed[active] < self.lengths[places[active]]]
            skipping_gap = active[self.is_gap[places[active] + step]]
            places = np.concatenate(
                [
                    places[active] + step,
                    places[skipping_gap] + 2 * step,
                    places[repeating],
                ]
            )
            n_consumed = np.concatenate(
                [
                    np.ones(len(active) + len(skipping_gap), np.int64),
                    n_consumed[repeating] + 1,
                ]
            )
            branches = np.concatenate([active, skipping_gap, repeating])
            gap_ids = gap_ids[branches]
            ngrams = ngrams[branches]
        return *map(np.concatenate, zip(*completed, (gap_ids, ngrams))), has_special


class _Spelled(NamedTuple):
    """A path node that holds several steps compacted into one string."""

    earlier: "_Spelled | None"
    letters: str


def _compact_path(path: tuple) -> _Spelled:
    """Merge a path's trailing uncompacted steps into one node. The prefix remains shared with other paths."""
    backtrace = []
    while path and not isinstance(path, _Spelled):
        path, letters = path
        backtrace.append(letters)
    return _Spelled(path, "".join(reversed(backtrace)))


def build_lattice(stretch: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the (candidate, channel cost) pairs for each token, with the original spelling first.

    A token is a run of one letter, a run of spaces or any other single character. Most letters are unambiguous, and
    consecutive unambiguous Latin letters are merged into one step.
    """
    first_chars = "" if stretch.isalpha() else _REPEATS.sub("", stretch)
    is_letter_separator = _mark_letter_separators(first_chars)
    position = -1
    for word in _WORDS_AND_GAPS.finditer(stretch):
        repetition_cost = _PLAIN_DOUBLE if _is_plain_word(word[0]) else _REPETITION
        for match in _UNITS.finditer(word[0]):
            token = match[0]
            if match["undoubted"]:
                position += len(token)
                yield [(token, 0.0)]
                continue
            position += 1
            if token.isalpha():
                candidates = [(token, 0.0)]
                if len(token) > 1:
                    candidates += [
                        (token[:length], repetition_cost)
                        for length in (1, 2)
                        if length < len(token)
                    ]
                yield candidates
                continue
            is_interior = 0 < position < len(first_chars) - 1
            is_leet = token in LEET and (
                token != "!" or is_interior and first_chars[position + 1].isalnum()
            )
            candidates = [
                (
                    token,
                    (
                        _STRAY_SIGN
                        if is_leet
                        else 0.0 if token.isspace() else _PUNCTUATION
                    ),
                )
            ]
            candidates += [(letter, _SUBSTITUTION) for letter in LEET.get(token, "")]
            if is_interior and token[0] in f" {SEPARATORS}":
                candidates.append(
                    ("", _SPACED_OUT if is_letter_separator[position] else _SPLIT_WORD)
                )
            yield candidates


def _is_plain_word(word: str) -> bool:
    return word.isalpha() and not _PADDED.search(word)


def _may_be_foreign(word: str) -> bool:
    return bool(_NAME.fullmatch(word)) and not _PADDED.search(word)


def _mark_letter_separators(first_chars: str) -> bytearray:
    """Given the first character of each token, flag the spaces and separators between isolated characters."""
    flags = bytearray(len(first_chars))
    for gap in _GAP_OF_SINGLES.finditer(first_chars):
        flags[gap.start() : gap.end()] = b"\1" * len(gap[0])
    return flags


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and end of each run of True values. The mask must start and end with False."""
    return np.flatnonzero(mask[1:] != mask[:-1]).reshape(-1, 2) + 1


def _build_symbol_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to model symbol."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    symbols = np.zeros(len(characters), np.uint8)
    is_letter = np.strings.isalpha(characters)
    symbols[is_letter] = list(map(_char_to_symbol, characters[is_letter].tolist()))
    return symbols


def _char_to_symbol(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    return (
        _N_SYMBOLS - _N_OTHER + ord(character) % _N_OTHER if character.isalpha() else 0
    )


_LATIN_SYMBOLS = bytes(_char_to_symbol(chr(code)) for code in range(256))


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Encode each symbol and its preceding context within the word as a single integer."""
    ngrams = symbols[_ORDER - 1 :].astype(np.int32)
    in_word = True
    for lag in range(1, _ORDER):
        previous = symbols[_ORDER - 1 - lag : -lag] * in_word
        ngrams += previous * np.int32(_N_SYMBOLS**lag)
        in_word = previous > 0
    return ngrams
