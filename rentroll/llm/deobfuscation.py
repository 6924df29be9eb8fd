"""Undo leetspeak, letter spacing and character repetition with a noisy channel and a character language model.

Each input character can be kept, replaced with a letter that it resembles, or deleted. These choices form a lattice,
and Viterbi decoding finds the path with the lowest combined channel and language model cost.

Spans that match an obfuscation pattern are decoded first. Doubled letters and spaces between letters also occur in
ordinary text, so a second pass decodes them with an edit penalty: every word with a doubled letter, and every run of
fragments separated by spaces that the model finds unlikely. The model alone would merge some ordinary words, so such
a decoding is accepted only if the caller's scoring function rates it above the original.
"""

import string
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rentroll.llm.batches import SLICE_BYTES, compute_histogram, iter_text_slices

# The letters that each character may represent, and the separators that may be inserted between letters.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATOR_CHARS = " *-._~"

# Channel costs, as negative log probabilities. A repeat costs about as much as a letter does in the language model.
_LOOKALIKE_COST = 0.5
_SPACER_COST = 0.5
_REPEAT_COST = 2.0
_SYMBOL_IN_WORD_COST = 8.0
_UNMARKED_COST = (
    4.0  # Penalty per edit when only the language model suggests obfuscation.
)
_UNLIKELY_COST = (
    9.0  # A character whose model cost exceeds this makes a nearby space suspicious.
)
_REMEMBERED_STRETCHES = 1 << 17
_REMEMBERED_LENGTH = 40

# The model's 32 symbols: a word boundary, any digit, a to z without accents, and four classes of other letters.
_GAP = 0
_DIGIT = 1
_FIRST_LETTER = 2
_FIRST_OTHER = 28
_SYMBOL_BITS, _ORDER = 5, 4
_SYMBOLS = 1 << _SYMBOL_BITS
_CONTEXTS = 1 << _SYMBOL_BITS * (_ORDER - 1)

_LETTER = r"[a-z\x{df}-\x{24f}]"
_SINGLE_CHAR = r"[a-z\x{df}-\x{24f}0-9!$+@|]"
_OBFUSCATION_PATTERNS = (
    rf"[0-9!$+@|]{_LETTER}",
    rf"{_LETTER}[0-9@]",
    rf"{_LETTER}\$\$?[.,;:!?]*(?: |$)",
    rf"{_LETTER}[*._~-]+{_SINGLE_CHAR}",
    *(letter * 3 for letter in string.ascii_lowercase),
)
_SPACED_LETTERS_PATTERN = (
    rf"(?:^| )(?:{_SINGLE_CHAR}[ *._~-]+){{2,}}{_SINGLE_CHAR}[.,;:!?]*(?: |$)"
)
_SUSPICIOUS_SPAN_PATTERN = (
    rf"{_SPACED_LETTERS_PATTERN}|[^ ]*(?:{'|'.join(_OBFUSCATION_PATTERNS)})[^ ]*"
)


@dataclass
class Deobfuscator:
    """Noisy channel decoder. ``costs`` holds each symbol's negative log probability given the previous three."""

    costs: np.ndarray

    def restore(
        self, texts: pa.Array, score_fn: Callable[[pa.Array], np.ndarray] | None = None
    ) -> pa.Array:
        """Return the most likely plain form of each text, lowercased and with control characters replaced by spaces.

        Doubled letters and split words are corrected only where ``score_fn`` rates the decoded span above the original.
        """
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[\x00-\x1f]", " "
        )
        marked = pc.replace_substring_regex(
            normalized, _SUSPICIOUS_SPAN_PATTERN, "\x01\\0\x01"
        )
        decoded, restored = {}, []
        for text in marked.to_pylist():
            parts = text.split("\x01")
            decoded.update(
                (span, self.decode(span)) for span in parts[1::2] if span not in decoded
            )
            parts[1::2] = [decoded[span] for span in parts[1::2]]
            restored.append("".join(parts))
        return pa.array(
            self._restore_unmarked(restored, score_fn) if score_fn else restored,
            pa.string(),
        )

    def decode(self, span: str, edit_penalty: float = 0.0) -> str:
        """Return the lowest-cost decoding of a span between word boundaries. Viterbi states are model contexts."""
        paths = {0: (0.0, None)}
        for choices in build_lattice(span + " ", edit_penalty):
            next_paths = {}
            for context, (cost, backpointer) in paths.items():
                for output, channel_cost in choices:
                    state, model_cost = self.step(context, output)
                    total_cost = cost + channel_cost + model_cost
                    if state not in next_paths or total_cost < next_paths[state][0]:
                        next_paths[state] = total_cost, (output, backpointer)
            paths = next_paths
        outputs = []
        backpointer = min(paths.values(), key=lambda path: path[0])[1]
        while backpointer:
            output, backpointer = backpointer
            outputs.append(output)
        return "".join(outputs[:0:-1])

    def step(self, context: int, output: str) -> tuple[int, float]:
        """Return the next context and the cost of ``output``. Empty output and repeated word boundaries are no-ops."""
        symbol = self._symbols[min(ord(output), 0xFFFF)] if output else None
        if symbol is None or symbol == _GAP == context % _SYMBOLS:
            return context, 0.0
        ngram = context << _SYMBOL_BITS | symbol
        return ngram % _CONTEXTS, self.costs.item(ngram)

    def _restore_unmarked(
        self, texts: list[str], score_fn: Callable[[pa.Array], np.ndarray]
    ) -> list[str]:
        """Decode letter runs that contain a doubled letter or an unlikely space. Texts must not contain newlines."""
        padding = " " * _ORDER
        text = "\n".join([padding, *texts, padding])
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        symbols = np.frombuffer(self._symbols, np.uint8).take(code_points, mode="clip")
        in_run = symbols >= _FIRST_LETTER
        doubled = np.flatnonzero((code_points[:-1] == code_points[1:]) & in_run[1:])
        spaces = (
            np.flatnonzero((code_points[1:-1] == ord(" ")) & in_run[:-2] & in_run[2:])
            + 1
        )
        spaces = spaces[self._are_unlikely(symbols, spaces)]
        in_run[spaces] = True
        runs = np.flatnonzero(np.diff(in_run, prepend=False)).reshape(-1, 2)
        candidate_runs = runs[
            np.unique(np.searchsorted(runs[:, 1], np.append(doubled, spaces)))
        ].tolist()
        spans = {text[start:stop] for start, stop in candidate_runs}
        corrections = {
            span: decoded for span in spans if (decoded := self._reading(span)) != span
        }
        if not corrections:
            return texts
        scores_higher = score_fn(pa.array(corrections.values())) > score_fn(
            pa.array(corrections.keys())
        )
        accepted = dict(compress(corrections.items(), scores_higher))
        parts = []
        cursor = 0
        for start, stop in candidate_runs:
            if text[start:stop] in accepted:
                parts += text[cursor:start], accepted[text[start:stop]]
                cursor = stop
        return "".join([*parts, text[cursor:]]).split("\n")[1:-1]

    def _are_unlikely(self, symbols: np.ndarray, spaces: np.ndarray) -> np.ndarray:
        """Flag spaces that are cheaper to delete, or that belong to an n-gram with an unusually high cost."""

        def iter_ngram_costs(offsets: list[int]) -> Iterator[np.ndarray]:
            ngram = 0
            for position, offset in enumerate(offsets, 1):
                ngram = (ngram & _CONTEXTS - 1) << _SYMBOL_BITS | symbols_by_offset[
                    offset
                ]
                if position >= _ORDER:
                    yield self.costs.take(ngram) * (ngram & _SYMBOLS**2 - 1 != _GAP)

        symbols_by_offset = {
            offset: symbols.take(spaces + offset).astype(np.int32)
            for offset in range(-_ORDER, _ORDER)
        }
        costs_with_space = np.array(list(iter_ngram_costs(list(symbols_by_offset))))
        savings = costs_with_space.sum(axis=0) - sum(
            iter_ngram_costs([offset for offset in symbols_by_offset if offset])
        )
        return (savings > _SPACER_COST + _UNMARKED_COST) | (
            costs_with_space.max(axis=0) > _UNLIKELY_COST
        )

    def _reading(self, span: str) -> str:
        """Decode a span that matches no obfuscation pattern. Short spans recur, so their results are cached."""
        if span in self._readings:
            return self._readings[span]
        if len(self._readings) >= _REMEMBERED_STRETCHES:
            self._readings.clear()
        decoded = self.decode(span, _UNMARKED_COST)
        if len(span) <= _REMEMBERED_LENGTH:
            self._readings[span] = decoded
        return decoded

    @cached_property
    def _readings(self) -> dict[str, str]:
        return {}

    @cached_property
    def _symbols(self) -> bytes:
        return _build_symbol_table().tobytes()


def fit_deobfuscator(documents: DataFrame) -> Deobfuscator:
    """Fit a character 4-gram language model on all documents, with Witten-Bell smoothing."""
    symbol_table = _build_symbol_table()

    def extract_ngrams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for batch_slice in iter_text_slices(batch, SLICE_BYTES):
            text = " ".join(["", *pc.utf8_lower(batch_slice["text"]).to_pylist(), ""])
            symbols = symbol_table.take(
                np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
            )
            ngrams = symbols.astype(np.int32)
            in_word = np.ones(len(symbols), bool)
            for lag in range(1, _ORDER):
                lagged_symbols = np.roll(symbols, lag)
                in_word &= lagged_symbols != _GAP
                ngrams |= (lagged_symbols * in_word).astype(
                    np.int32
                ) << _SYMBOL_BITS * lag
            yield ngrams

    counts = compute_histogram(
        documents.select("text"), extract_ngrams, _CONTEXTS * _SYMBOLS
    ).reshape((_SYMBOLS,) * _ORDER)
    counts[..., _GAP, _GAP] = 0
    probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for backoff_level in reversed(range(_ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(backoff_level)))
        n_types = np.maximum(np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1)
        probabilities = (ngram_counts + n_types * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_types
        )
    # Words are counted independently, so any context before a word boundary is ignored.
    probabilities[:, _GAP] = probabilities[_GAP, _GAP]
    probabilities[:, :, _GAP] = probabilities[_GAP, _GAP, _GAP]
    return Deobfuscator(-np.log(probabilities).astype(np.float32).ravel())


def build_lattice(
    span: str, edit_penalty: float = 0.0
) -> Iterator[list[tuple[str, float]]]:
    """Yield each character's candidate outputs and their costs. Substitutions and deletions add ``edit_penalty``."""
    for prev_char, char, next_char in zip(
        " " + span, span, span[1:] + " ", strict=False
    ):
        is_symbol_in_word = char in HOMOGLYPHS and (
            next_char.isalpha() or prev_char.isalpha() and char != "!"
        )
        edits = [
            (letter, _LOOKALIKE_COST + edit_penalty)
            for letter in HOMOGLYPHS.get(char, "")
        ]
        if _is_deletable(prev_char, char, next_char):
            edits.append(
                (
                    "",
                    (_SPACER_COST if char in SEPARATOR_CHARS else _REPEAT_COST)
                    + edit_penalty,
                )
            )
        yield [(char, _SYMBOL_IN_WORD_COST * is_symbol_in_word), *edits]


def _is_deletable(prev_char: str, char: str, next_char: str) -> bool:
    return (
        char == prev_char != " "
        or char in SEPARATOR_CHARS
        and next_char != " " != prev_char
    )


def _build_symbol_table() -> np.ndarray:
    """Build a lookup table from each lowercase character of the Basic Multilingual Plane to its model symbol."""
    table = np.full(0x10000, _GAP, np.uint8)
    for code_point in range(len(table)):
        if chr(code_point).isalpha():
            letter_index = string.ascii_lowercase.find(
                unicodedata.normalize("NFKD", chr(code_point))[0]
            )
            table[code_point] = (
                _FIRST_LETTER + letter_index
                if letter_index >= 0
                else _FIRST_OTHER + code_point % (_SYMBOLS - _FIRST_OTHER)
            )
        elif chr(code_point).isdigit():
            table[code_point] = _DIGIT
    return table
