"""Restore obfuscated words with a noisy channel model.

Each run of identical characters is a lattice column, with one arc per candidate replacement.
Viterbi decoding finds the path that minimizes the channel cost plus the cost under a character
language model of the corpus. Decoding is vectorized over thousands of distinct words at a time.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    expand_runs,
    map_batches,
    map_texts,
    lengths_to_offsets,
)

# Leetspeak symbols and homoglyphs, mapped to the Latin letters they can represent.
_CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
    "а": "a",
    "е": "e",
    "і": "i",
    "к": "k",
    "м": "m",
    "о": "o",
    "р": "p",
    "с": "c",
    "ѕ": "s",
    "т": "t",
    "у": "y",
    "х": "x",
    "α": "a",
    "ι": "i",
    "ο": "o",
    "υ": "u",
}

# Channel costs, in nats.
_SYMBOL_SUBSTITUTION_COST = 3.0
_LETTER_SUBSTITUTION_COST = 8.0
_LITERAL_DIGIT_COST = 3.0
_INSERTED_PUNCTUATION_COST = 1.5
_DOUBLED_LETTER_COST = 6.0
_ELONGATION_COST = 1.0

# A decoding unit is either a sequence of space-separated single characters or a span without whitespace.
_UNIT_REGEX = re.compile(
    r"(?:[\w@$!|*][ \t]{1,3}){2,64}[\w@$](?!\w)|[\w@$!|+(€](?:\S{0,62}[\w@$!|+€])?"
)

_SPACE_CODE_POINT = ord(" ")
_UNITS_PER_LATTICE = 16_000
_TABLE_BITS = 22
_CHAR_BITS = 12
_CONTEXT_LENGTHS = (0, 2, 4)
_STATE_MASK = (1 << _CHAR_BITS * max(_CONTEXT_LENGTHS)) - 1
_PRIOR_WEIGHT = 8.0
_UNSEEN_CHAR_PROBABILITY = 1e-3


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


def _to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Hash code points to symbols of ``_CHAR_BITS`` bits. Zero is reserved for padding."""
    return code_points % (2**_CHAR_BITS - 1) + 1


def _hash_buckets(
    states: np.ndarray, symbols: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield the bucket indices of the contexts and of their n-grams for each context length."""
    for length in _CONTEXT_LENGTHS:
        contexts = (
            states & (1 << _CHAR_BITS * length) - 1
        ) << _CHAR_BITS | length << 60
        hashes = (keys * 0x2545F4914F6CDD1D for keys in (contexts, contexts | symbols))
        yield [
            (hashed >> (64 - _TABLE_BITS)) & (2**_TABLE_BITS - 1) for hashed in hashes
        ]


@dataclass(frozen=True)
class CharacterModel:
    """Hashed counts of character 1-, 3- and 5-grams within words. Takes 16 MB regardless of corpus size."""

    counts: np.ndarray

    def extend(
        self, states: np.ndarray, chars: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost of each next character and the resulting state. A space ends the word."""
        symbols = _to_symbols(chars)
        probability = _UNSEEN_CHAR_PROBABILITY
        for contexts, ngrams in _hash_buckets(states, symbols):
            totals = self.counts[contexts]
            probability = (
                np.minimum(self.counts[ngrams], totals) + _PRIOR_WEIGHT * probability
            ) / (totals + _PRIOR_WEIGHT)
        in_word = chars != _SPACE_CODE_POINT
        return (
            -np.log(probability) * (in_word | (states != 0)),
            (states << _CHAR_BITS | symbols) * in_word & _STATE_MASK,
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    counts = np.zeros(2**_TABLE_BITS)
    for batch in batches:
        tokens = pc.value_counts(
            pc.utf8_split_whitespace(pc.utf8_lower(batch["text"])).flatten()
        )
        words = pc.split_pattern_regex(tokens.field("values"), r"\PL+")
        frequencies = (
            tokens.field("counts").take(pc.list_parent_indices(words)).to_numpy()
        )
        lengths = pc.utf8_length(words.flatten()).to_numpy() + 1
        symbols = _to_symbols(
            _to_code_points(
                "".join(f"{word} " for word in words.flatten().to_numpy(False))
            )
        )
        positions = expand_runs(np.zeros_like(lengths), lengths)
        states = np.zeros_like(symbols)
        for lag in range(max(_CONTEXT_LENGTHS)):
            states |= np.roll(symbols, lag + 1) * (positions > lag) << _CHAR_BITS * lag
        weights = np.repeat(frequencies * (lengths > 1), lengths).astype(float)
        for pair in _hash_buckets(states, symbols):
            for buckets in pair:
                np.add.at(counts, buckets, weights)
    nonzero_buckets = np.flatnonzero(counts)
    yield {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Count character n-grams over all words in ``text``. Each task emits at most one row per hash bucket."""
    partial_counts = map_batches(
        docs.select("text"),
        _count_ngrams,
        pa.schema({"bucket": pa.int32(), "count": pa.int64()}),
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("count").cast("float").alias("count"))
        .toArrow()
    )
    counts = np.zeros(2**_TABLE_BITS, np.float32)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return CharacterModel(counts)


@lru_cache(maxsize=2**16)
def readings(char: str, run: int) -> list[tuple[str, float]]:
    """Return candidate replacements and channel costs for ``run`` repeats of ``char``. A space ends a word."""
    if char == "\n":
        return [(" ", 0.0)]
    if unicodedata.category(char) in ("Cf", "Mn"):
        return [("", 0.0)]
    base_char = unicodedata.normalize("NFKD", char)[0].lower()
    substitutes = _CHAR_SUBSTITUTIONS.get(
        char, base_char if base_char != char and "a" <= base_char <= "z" else ""
    )
    if char.isalpha():
        letters, non_letters = [
            (char, 0.0),
            *((letter, _LETTER_SUBSTITUTION_COST) for letter in substitutes),
        ], []
    else:
        letters = [(letter, _SYMBOL_SUBSTITUTION_COST) for letter in substitutes]
        non_letters = (
            [(" ", _LITERAL_DIGIT_COST)]
            if char.isdigit()
            else [(" ", 0.0), ("", _INSERTED_PUNCTUATION_COST)]
        )
    repeats = {1: {1: 0.0}, 2: {2: 0.0, 1: _DOUBLED_LETTER_COST}}.get(
        run, dict.fromkeys((1, 2), _ELONGATION_COST)
    )
    return non_letters + [
        (letter * n, cost + penalty)
        for letter, cost in letters
        for n, penalty in repeats.items()
    ]


class _Lattice:
    """The concatenated lattice columns of many units. Each unit ends in a column whose only arc is a space."""

    def __init__(self, units: Sequence[str]):
        chars = _to_code_points("\n".join(units) + "\n")
        starts = np.flatnonzero(np.diff(chars, prepend=-1))
        columns = pc.dictionary_encode(
            chars[starts] * 4 + np.minimum(np.diff(starts, append=len(chars)), 3)
        )
        arc_groups = [
            readings(chr(key // 4), key % 4) for key in columns.dictionary.to_pylist()
        ]
        arcs = [arc for group in arc_groups for arc in group]
        self.outputs = _to_code_points(
            "".join(text.ljust(2, "\0") for text, _ in arcs)
        ).reshape(-1, 2)
        self.costs = np.array([cost for _, cost in arcs])
        sizes = np.array(list(map(len, arc_groups)))
        group_indices = columns.indices.to_numpy()
        self.first_arcs = lengths_to_offsets(sizes)[group_indices]
        self.n_arcs = sizes[group_indices]
        self.is_last = chars[starts] == ord("\n")

    def best_arcs(self, model: CharacterModel) -> np.ndarray:
        """Return, for each column, the arc on its unit's minimum-cost path."""
        unit_starts = np.flatnonzero(np.roll(self.is_last, 1))
        columns = unit_starts[np.maximum.reduceat(self.n_arcs, unit_starts) > 1]
        active = np.arange(len(columns))
        states = np.zeros_like(columns)
        costs = np.zeros(len(columns))
        backpointers = []
        while len(active):
            fan_out = self.n_arcs[columns[active]]
            parents = np.repeat(active, fan_out)
            arcs = expand_runs(self.first_arcs[columns[active]], fan_out)
            columns = columns[parents]
            states = states[parents]
            costs = costs[parents] + self.costs[arcs]
            for chars in self.outputs[arcs].T:
                emitting = np.flatnonzero(chars)
                model_costs, states[emitting] = model.extend(
                    states[emitting], chars[emitting]
                )
                costs[emitting] += model_costs

            # Keep only the minimum-cost path for each (column, state) pair.
            order = np.lexsort((costs, states, columns))
            best_paths = order[
                (
                    np.diff(columns[order], prepend=-1)
                    | np.diff(states[order], prepend=-1)
                )
                != 0
            ]
            backpointers.append(
                (columns[best_paths], arcs[best_paths], parents[best_paths])
            )
            active = np.flatnonzero(~self.is_last[columns[best_paths]])
            columns = columns[best_paths] + 1
            states = states[best_paths]
            costs = costs[best_paths]

        selected_arcs = self.first_arcs.copy()
        on_path = np.zeros(0, int)
        for columns, arcs, parents in reversed(backpointers):
            on_path = np.concatenate((on_path, np.flatnonzero(self.is_last[columns])))
            selected_arcs[columns[on_path]] = arcs[on_path]
            on_path = parents[on_path]
        return selected_arcs


def decode_units(units: Sequence[str], model: CharacterModel) -> list[str]:
    """Decode each non-empty, lowercase unit into its most likely words, separated by single spaces."""
    lattice = _Lattice(units)
    chars = lattice.outputs[lattice.best_arcs(model)]
    chars[lattice.is_last, 0] = ord("\n")
    decoded = chars[chars != 0].astype(np.uint32).tobytes().decode("utf-32-le")
    return [
        " ".join(unit.split()) if " " in unit else unit
        for unit in decoded.split("\n")[:-1]
    ]


def deobfuscate_texts(texts: list[str], model: CharacterModel) -> pa.Array:
    """Return the deobfuscated lowercase words of each text, separated by single spaces."""
    units = pa.array(
        [_UNIT_REGEX.findall(text.lower()) for text in texts], pa.list_(pa.string())
    )
    encoded = units.flatten().dictionary_encode()
    unit_batches = batched(encoded.dictionary.to_numpy(False), _UNITS_PER_LATTICE)
    decoded = pa.array(
        [words for batch in unit_batches for words in decode_units(batch, model)],
        pa.string(),
    )
    words = decoded.take(encoded.indices)
    non_empty = pc.not_equal(words, "")
    offsets = lengths_to_offsets(non_empty.to_numpy(False))[units.offsets.to_numpy()]
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, words.filter(non_empty)), " "
    )


def deobfuscate(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add or replace ``restored`` with the deobfuscated words of ``text``. Null text yields an empty string."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(
        "restored",
        map_texts(
            "text",
            lambda texts: deobfuscate_texts(texts, broadcast_model.value),
            pa.string(),
        ),
    )
