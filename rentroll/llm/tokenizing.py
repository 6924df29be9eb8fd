"""Token ids of whole documents, from a tokenizer file of the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rentroll.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    cuts,
    sizes_to_offsets,
    to_byte_buffers,
    release_unused_memory,
)

# The more text is encoded together, the more of its words are repeats.
ENCODING_BYTES = 32 << 20
_PIECES_PER_STRING = 128
_BYTES_PER_CALL = 64 << 10


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass
class DocumentEncoder:
    """Gives each text's ids, without special tokens, followed by ``end_id``.

    It carries the tokenizer's definition along, so executors need no copy of the file. ``token_bytes``, the
    size of each token's text, is there if texts may be cut behind words without changing their ids.
    """

    definition: str
    end_id: int
    vocabulary_size: int
    token_bytes: np.ndarray | None

    @classmethod
    def from_file(cls, path: str, end_id: int = 0) -> "DocumentEncoder":
        """Read a tokenizer. Its truncation and padding, if any, are turned off."""
        settings = json.loads(Path(path).read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        definition = json.dumps(settings)
        vocabulary = Tokenizer.from_str(definition).get_vocab()
        sizes = np.zeros(max(end_id, *vocabulary.values()) + 1, np.int32)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token in settings["added_tokens"]:
            sizes[token["id"]] = len(token["content"].encode())
        return cls(
            definition,
            end_id,
            len(sizes),
            sizes if _is_plain_byte_level(settings) else None,
        )

    @property
    def id_type(self) -> np.dtype:
        """The narrowest type that holds every id."""
        return np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets of the texts among them."""
        parts, lengths = [], []
        for ids, offsets in (
            [self._encode_whole(texts)]
            if self.token_bytes is None
            else self._encode_by_piece(texts)
        ):
            parts.append(np.insert(ids, offsets[1:], self.end_id))
            lengths.append(np.diff(offsets) + 1)
        return np.concatenate(parts), sizes_to_offsets(np.concatenate(lengths))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = [np.empty(0, self.id_type)]
        for start, stop in cuts(np.diff(to_byte_buffers(texts)[1]), _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start:stop].to_pylist(), add_special_tokens=False
            )
            parts += [np.array(encoding.ids, self.id_type) for encoding in encodings]
        return np.concatenate(parts), np.cumsum([len(part) for part in parts])

    def _encode_by_piece(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The same ids, some texts at a time: cut where no token can span, and encode each distinct piece once."""
        slices = [
            _pretokenize(texts[start:stop])
            for start, stop in cuts(np.diff(to_byte_buffers(texts)[1]), SLICE_BYTES)
        ]
        firsts = [part.offsets.to_numpy() for part in slices]
        slices = (
            pa.chunked_array(part.values for part in slices).dictionary_encode().chunks
        )
        release_unused_memory()
        known = self._encode_pieces(slices[0].dictionary)
        for pieces, first_pieces in zip(slices, firsts, strict=True):
            lists = known.take(pieces.indices)
            yield lists.values.to_numpy(), lists.offsets.to_numpy()[first_pieces]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """A string for each piece would be slow, so they stay joined where that is safe and are told apart by size."""
        data, offsets = to_byte_buffers(pieces)
        apart = ~_find_word_boundaries(data)[offsets]
        apart[::_PIECES_PER_STRING] = True
        ids, _ = self._encode_whole(
            to_binary_array(data, offsets[apart]).view(pa.string())
        )
        ends = np.cumsum(self.token_bytes[ids], dtype=np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, offsets.astype(np.int32), "right"), ids
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        return Tokenizer.from_str(self.definition)


def _is_plain_byte_level(settings: dict) -> bool:
    """Whether each token stands for its own bytes, and none reaches over the end of a word."""
    splitter = settings["pre_tokenizer"] or {}
    model = settings["model"]
    added = settings["added_tokens"]
    return (
        settings["normalizer"] is None
        and {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        <= splitter.items()
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and not any(
            _find_word_boundaries(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
            for token in added
        )
    )


def _pretokenize(texts: pa.Array) -> pa.ListArray:
    """Each text as a list of pieces. An empty one follows the last list, so that there always is one."""
    data, offsets = to_byte_buffers(texts)
    is_cut = _find_word_boundaries(data)
    is_cut[offsets] = True
    bounds = np.append(np.flatnonzero(is_cut), len(data))
    return pa.ListArray.from_arrays(
        np.searchsorted(bounds, offsets), to_binary_array(data, bounds)
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """For each byte and the end: whether the byte-level splitter surely starts afresh there.

    It does at a comma or full stop behind a small letter, and at a space or line feed behind anything that
    cannot be white space. Beyond ASCII, the UTF-8 of white space begins with C2, E1, E2 or E3.
    """
    found = np.zeros(len(data) + 1, bool)
    for start in range(1, len(data), _BYTES_PER_CALL):
        # Three bytes of look-back, with spaces before the first.
        part = np.pad(
            data[max(start - 3, 0) : start + _BYTES_PER_CALL],
            (max(3 - start, 0), 0),
            constant_values=0x20,
        )
        sign, last = part[3:], part[2:-1]
        not_white = (
            (last > 0x20) & (part[1:-2] != 0xC2) & (part[:-3] - np.uint8(0xE1) > 2)
        )
        gap = (sign == ord(" ")) | (sign == ord("\n"))
        stop = (sign == ord(",")) | (sign == ord("."))
        found[start : start + len(sign)] = gap & not_white | stop & (
            last - np.uint8(ord("a")) < 26
        )
    return found
