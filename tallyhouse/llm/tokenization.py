"""Tokenize text with a ``tokenizers`` file, caching the token ids of each distinct word per worker."""

import os
from array import array
from dataclasses import dataclass
from functools import cached_property, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.batches import lengths_to_offsets, splitmix64

_MAX_REMEMBERED_BYTES = 32 * 2**20
_SLOT_BITS = 22
# Linear probing limit. A new word evicts a cached one only if all probed slots are occupied.
_SLOTS_PER_WORD = 4
_LATIN_LETTERS = "".join(
    char for char in map(chr, [*range(128), *range(0xC0, 0x100)]) if char.isalpha()
)
_PLAIN_WORD_REGEX = f"^ ?[{_LATIN_LETTERS}]+$"
_PROBE_TEXT = "One word, two words.\nIt's Été  here!\n\n 12 345; x=y? end "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. The last offset is the total byte count."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _slots(words: pa.Array) -> np.ndarray:
    """Hash each word to a hash table slot. Words must be non-empty."""
    data, offsets = _to_utf8_buffers(words)
    # Read each word in 8-byte chunks and shift out any bytes past its end.
    chunks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(7, np.uint8)), strides=1
    )
    chunk_counts = (np.diff(offsets) + 7) // 8
    chunk_offsets = lengths_to_offsets(chunk_counts)
    word_indices = np.arange(len(words)).repeat(chunk_counts)
    starts = offsets[word_indices] + 8 * (
        np.arange(len(word_indices)) - chunk_offsets[word_indices]
    )
    remaining_bytes = (offsets[1:][word_indices] - starts).view(np.uint64)
    salted = (
        chunks[starts] << 64 - 8 * np.minimum(remaining_bytes, 8)
    ) + remaining_bytes * 0x9E3779B97F4A7C15
    return (
        np.diff(
            splitmix64(salted).cumsum()[chunk_offsets[1:] - 1], prepend=np.uint64(0)
        )
        >> 64 - _SLOT_BITS
    ).view(np.int64)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes where a word-splitting tokenizer starts a word, regardless of wider context."""
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # All characters from U+00C0 to U+00FF are letters, except the multiplication and division signs.
    is_accented = (data == 0xC3) & (np.roll(data, -1) | 0x20 != 0xB7)
    is_visible = (data >= ord("!")) & (data <= ord("~"))
    # Two-byte characters from U+00C0 upward are never whitespace.
    after_visible = np.roll(is_visible, 1) | np.roll((data >= 0xC3) & (data <= 0xDF), 2)
    is_delimiter = reduce(
        np.logical_or,
        (data == byte for byte in b".,\n*"),
        is_visible & (data <= ord("&")),
    )
    return (
        ((data == ord(" ")) & after_visible)
        | (is_delimiter & (np.roll(is_letter, 1) | np.roll(is_accented, 2)))
        | (
            (is_letter | is_accented)
            & np.roll(data == ord("\n"), 1)
            & np.roll(is_visible, 2)
        )
    )


class _ByteStrings:
    """Append-only byte strings in two flat buffers, using far less memory than Python objects. Entry 0 is empty."""

    def __init__(self) -> None:
        self.content = bytearray()
        self.offsets = array("i", (0, 0))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def extend(self, values: pa.Array) -> None:
        if len(values):
            data, offsets = _to_utf8_buffers(values)
            self.offsets.frombytes(
                (offsets[1:] + len(self.content)).astype(np.int32).tobytes()
            )
            self.content += data.tobytes()

    def take(self, places: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.content)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(places)


class WordEncoder:
    """Encoder that caches the token ids of recent words and matches the tokenizer's output for whole texts.

    Word-level caching requires a tokenizer that splits on spaces and punctuation before merging. This is
    checked on a probe text; tokenizers that fail the check fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._forget()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self._merge = self.tokenizer.model.tokenize

        # Precompute the model input for space and Latin letters so plain words skip normalization and pre-tokenization.
        char_map = {
            ord(char): "".join(self._prepare(char)) for char in f" {_LATIN_LETTERS}"
        }
        samples = (_LATIN_LETTERS, f" {_LATIN_LETTERS}")
        self._spelled_alike = all(
            self._prepare(word) == [word.translate(char_map)] for word in samples
        )
        self._spelling = pa.array(
            [char_map.get(code_point, "") for code_point in range(256)]
        )
        self._by_word = True
        self._by_word = self.encode(pa.array([_PROBE_TEXT]), 0)[0][
            :-1
        ].tolist() == self._ids(_PROBE_TEXT)

    def _prepare(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _spell(self, words: pa.Array) -> np.ndarray:
        """Convert plain words to model input using the precomputed character map."""
        codes = np.frombuffer(
            "".join(words.to_numpy(False)).encode("latin-1"), np.uint8
        )
        letters = pa.ListArray.from_arrays(
            lengths_to_offsets(pc.utf8_length(words).to_numpy()),
            self._spelling.take(codes),
        )
        return pc.binary_join(letters, "").to_numpy(False)

    def _remember(self, plain_words: pa.Array, other_words: pa.Array) -> None:
        """Encode new words and append them to the cache, plain words first."""
        ids, offsets, tokenize = [], [0], self._merge
        for word in self._spell(plain_words):
            ids += [token.id for token in tokenize(word)]
            offsets.append(len(ids))
        for word in other_words.to_numpy(False):
            ids += self._ids(word)
            offsets.append(len(ids))
        self._words.extend(pa.concat_arrays([plain_words, other_words]))
        self._word_ids.extend(ids_as_binary(np.array(ids, np.uint32), np.diff(offsets)))

    def _forget(self) -> None:
        self._places = np.zeros(2**_SLOT_BITS, np.int32)
        self._words, self._word_ids = _ByteStrings(), _ByteStrings()

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache index (0 on a miss) and the slot it occupies or should be inserted into."""
        words, slots = words.cast(pa.binary()), _slots(words)
        cache_indices = np.zeros(len(words), np.int32)
        pending = np.arange(len(words))
        for _ in range(_SLOTS_PER_WORD):
            slots[pending] = probed_slots = slots[pending] + 1 & len(self._places) - 1
            candidate_indices = self._places[probed_slots]
            is_match = pc.equal(self._words.take(candidate_indices), words).to_numpy(
                False
            )
            cache_indices[pending] = candidate_indices * is_match
            collisions = np.flatnonzero((candidate_indices > 0) & ~is_match)
            pending = pending[collisions]
            words = words.take(collisions)
        return cache_indices, slots

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as binary values."""
        if (
            len(self._words.content) + len(self._word_ids.content)
            > _MAX_REMEMBERED_BYTES
        ):
            self._forget()
        cache_indices, slots = self._look_up(words)
        misses = np.flatnonzero(cache_indices == 0)
        is_plain = (
            pc.match_substring_regex(words.take(misses), _PLAIN_WORD_REGEX).to_numpy(
                False
            )
            & self._spelled_alike
        )
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        inserted = np.concatenate((plain_misses, other_misses))
        self._places[slots[inserted]] = cache_indices[inserted] = len(
            self._words
        ) + np.arange(len(inserted))
        self._remember(words.take(plain_misses), words.take(other_misses))
        return self._word_ids.take(cache_indices)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with ``end_id`` after each text, and per-text counts. Nulls are treated as empty."""
        data, text_offsets = _to_utf8_buffers(texts.fill_null(""))
        is_boundary = np.append(
            _find_word_starts(data) if self._by_word else np.zeros(len(data), bool),
            True,
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)

        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        _, offsets_buffer, ids_buffer = (
            self._encode_words(words.dictionary)
            .cast(pa.large_binary())
            .take(words.indices)
            .buffers()
        )
        offsets = (
            np.frombuffer(offsets_buffer, np.int64)[
                np.searchsorted(word_offsets, text_offsets)
            ]
            // 4
        )
        return (
            np.insert(
                np.frombuffer(ids_buffer, np.uint32, offsets[-1]), offsets[1:], end_id
            ),
            np.diff(offsets) + 1,
        )


@dataclass
class _BroadcastTokenizer:
    definition: str

    @cached_property
    def encoder(self) -> WordEncoder:
        return WordEncoder(self.definition)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer so that executors do not need a copy of its file.

    Each worker builds ``value.encoder`` once and releases it with the broadcast when it moves to another job.
    """
    return spark.sparkContext.broadcast(
        _BroadcastTokenizer(Path(path).read_text("utf-8"))
    )


def ids_as_binary(ids: np.ndarray, lengths: np.ndarray | list[int]) -> pa.Array:
    """Split ``ids`` into sequences of the given ``lengths`` and serialize each as little-endian uint32 bytes."""
    offsets = lengths_to_offsets(lengths)
    if offsets[-1] != len(ids):
        raise ValueError(
            f"The lengths add up to {offsets[-1]}, but there are {len(ids)} ids."
        )
    buffers = [
        None,
        pa.py_buffer(4 * offsets),
        pa.py_buffer(np.ascontiguousarray(ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
