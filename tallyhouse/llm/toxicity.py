"""Toxicity scoring on deobfuscated text.

Scores come from a sparse logistic regression over the text's terms: whole words, and word stems
written as ``stem*``. Terms are learned from labels, so there is no built-in word list.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    count,
    desc,
    greatest,
    log,
    monotonically_increasing_id,
    posexplode,
    size,
    split,
    xxhash64,
)

from tallyhouse.llm.batches import (
    expand_runs,
    map_batches,
    map_texts,
    lengths_to_offsets,
)
from tallyhouse.llm.corpus import bind, sample_labelled_documents
from tallyhouse.llm.deobfuscation import (
    CharacterModel,
    deobfuscate,
    fit_character_model,
    deobfuscate_texts,
)
from tallyhouse.llm.logistic import SparseMatrix, fit_sparse_logistic, log_loss, sigmoid
from tallyhouse.scratch import staged

_STEM_LENGTHS = range(3, 11)
_TRIAL_WEIGHTS = (1, 2, 4)
_SLICE_CELLS = 2**18
_RIDGE = 0.1


def _extract_terms(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return parallel arrays of word indices and terms (whole words and their stems)."""
    lengths = pc.utf8_length(words).to_numpy()
    word_indices = [np.flatnonzero(lengths > length) for length in (0, *_STEM_LENGTHS)]
    whole_words, *stem_groups = map(words.take, word_indices)
    stems = (
        pc.utf8_replace_slice(group, length, 2**30, "*")
        for group, length in zip(stem_groups, _STEM_LENGTHS)
    )
    return np.concatenate(word_indices), pa.concat_arrays([whole_words, *stems])


def _count_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(rows << 32 | columns, return_counts=True)
    return pairs >> 32, pairs & 0xFFFF_FFFF, counts


def _count_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, tuple[np.ndarray, ...]]:
    """Return ``terms`` (default: all terms found) and a sparse matrix of distinct word counts per text and term."""
    words = pc.split_pattern(texts, " ")
    encoded = words.flatten().dictionary_encode()
    word_indices, extracted_terms = _extract_terms(encoded.dictionary)
    terms = extracted_terms.unique() if terms is None else terms
    term_indices = pc.index_in(extracted_terms, terms)
    word_indices = word_indices[term_indices.is_valid().to_numpy(False)]
    terms_by_word = term_indices.drop_null().to_numpy()[np.argsort(word_indices)]
    n_terms = np.bincount(word_indices, minlength=len(encoded.dictionary))

    rows, row_words, _ = _count_pairs(
        pc.list_parent_indices(words).to_numpy(), encoded.indices.to_numpy()
    )
    positions = expand_runs(lengths_to_offsets(n_terms)[row_words], n_terms[row_words])
    return terms, _count_pairs(
        np.repeat(rows, n_terms[row_words]), terms_by_word[positions]
    )


def _word_counts(texts: pa.Array) -> np.ndarray:
    return pc.count_substring(texts, " ").to_numpy() + 1


@dataclass(frozen=True)
class Lexicon:
    """Terms and their frequency per word of non-toxic text."""

    terms: list[str]
    clean_rates: np.ndarray

    def evidence(
        self, deobfuscated_texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features (rows, term indices, values) that compare observed with expected term counts."""
        _, (rows, terms, counts) = _count_terms(
            deobfuscated_texts, pa.array(self.terms, pa.string())
        )
        expected = self.clean_rates[terms] * _word_counts(deobfuscated_texts)[rows]
        return rows, terms, np.log1p(counts / (0.25 + expected))


@dataclass(frozen=True)
class ToxicityModel:
    """Trained model with all the state a task needs to score texts."""

    characters: CharacterModel
    lexicon: Lexicon
    intercept: float
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, terms, values = self.lexicon.evidence(
            deobfuscate_texts(texts, self.characters)
        )
        return sigmoid(
            self.intercept + np.bincount(rows, values * self.weights[terms], len(texts))
        )


def _compute_term_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        terms, (rows, term_indices, counts) = _count_terms(batch["text"])
        is_toxic = batch["label"].to_numpy()[rows]
        stats = {
            "toxic": is_toxic,
            "clean": 1 - is_toxic,
            "clean_uses": (1 - is_toxic) * counts,
        }
        yield {"term": terms} | {
            name: np.bincount(term_indices, values) for name, values in stats.items()
        }


def _find_candidate_terms(sample: DataFrame) -> tuple[Lexicon, np.ndarray]:
    """Return the terms that are overrepresented in toxic documents and their log-likelihood ratios."""
    word_count = size(split("text", " "))
    sample_stats = sample.agg(
        count("*"), F.sum("label"), F.sum(word_count * (1 - col("label")))
    )
    n_texts, n_toxic, n_clean_words = sample_stats.first()
    prior = ((n_toxic or 0) + 1) / (n_texts + 2)

    count_columns = ("toxic", "clean", "clean_uses")
    schema = pa.schema({"term": pa.string()} | dict.fromkeys(count_columns, pa.int64()))
    partial_counts = map_batches(sample, _compute_term_statistics, schema)
    totals = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    toxic, clean = col("toxic"), col("clean")
    toxic_rate = (toxic + prior) / (toxic + clean + 1)
    llr = toxic * log(toxic_rate / prior) + clean * log((1 - toxic_rate) / (1 - prior))
    candidates = totals.where((toxic >= 2) & (toxic_rate > prior)).withColumn(
        "surprise", llr
    )
    # Break ties in favour of the most specific term.
    ranked = candidates.orderBy(desc("surprise"), F.length("term").desc(), desc("term"))
    collected = ranked.select("term", "clean_uses", "surprise").toArrow()
    clean_rates = collected["clean_uses"].to_numpy() / (n_clean_words or 1)
    return (
        Lexicon(collected["term"].to_pylist(), clean_rates),
        collected["surprise"].to_numpy(),
    )


def _augment_with_word_dropout(sample: DataFrame) -> DataFrame:
    """Add a copy of each text with about half its words dropped, so that a term must be predictive on its own."""

    def drop_words(seed: Column) -> Column:
        return array_join(
            F.filter(split("text", " "), lambda word: xxhash64(word, seed) < 0), " "
        )

    versions = posexplode(array("text", bind(xxhash64("text"), drop_words))).alias(
        "version", "text"
    )
    augmented = sample.select("number", "label", versions)
    return augmented.select(
        (2 * col("number") + col("version")).alias("number"), "label", "text"
    )


def _build_feature_entries(
    sample: DataFrame, lexicon: Lexicon
) -> tuple[DataFrame, np.ndarray]:
    """Return (``row``, ``term``, ``value``) feature entries and labels. The last row is an empty, non-toxic text."""
    label_table = sample.select("number", "label").toArrow().sort_by("number")
    text_ids = label_table["number"].to_numpy()

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows, terms, values = lexicon.evidence(batch["text"])
            global_rows = np.searchsorted(text_ids, batch["number"].to_numpy())
            yield {
                "row": global_rows[rows],
                "term": terms,
                "value": values.astype(np.float32),
            }

    schema = pa.schema({"row": pa.int32(), "term": pa.int32(), "value": pa.float32()})
    return map_batches(sample, extract_features, schema), np.append(
        label_table["label"].to_numpy(), 0.0
    )


def _accumulate_gains(
    gains: np.ndarray, matrix: SparseMatrix, labels: np.ndarray, margins: np.ndarray
) -> None:
    """Add the loss reduction from the entries of ``matrix`` to ``gains`` in place, per trial weight and term."""
    base_loss = log_loss(margins, labels)
    for start in range(0, len(matrix.rows), _SLICE_CELLS):
        chunk = slice(start, start + _SLICE_CELLS)
        rows = matrix.rows[chunk]
        terms = matrix.columns[chunk]
        values = matrix.values[chunk]
        for trial_gains, weight in zip(gains, _TRIAL_WEIGHTS):
            np.add.at(
                trial_gains,
                terms,
                base_loss[rows]
                - log_loss(margins[rows] + weight * values, labels[rows]),
            )


def _compute_gains(
    matrix: SparseMatrix, labels: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return each term's maximum loss reduction across the trial weights."""
    gains = np.zeros((len(_TRIAL_WEIGHTS), matrix.shape[1]))
    _accumulate_gains(gains, matrix, labels, margins)
    return gains.max(axis=0)


def _collect_eligible_terms(
    entries: DataFrame, labels: np.ndarray, margins: np.ndarray, min_gains: np.ndarray
) -> tuple[np.ndarray, SparseMatrix]:
    """Collect the terms that reach their minimum gain and their feature columns. The rest stays on the executors."""
    gain_columns = [f"gain_{weight}" for weight in _TRIAL_WEIGHTS]

    def compute_partial_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        gains = np.zeros((len(gain_columns), len(min_gains)))
        for batch in batches:
            matrix = SparseMatrix(
                *(column.to_numpy() for column in batch.columns),
                (len(labels), len(min_gains)),
            )
            _accumulate_gains(gains, matrix, labels, margins)
        active_terms = np.flatnonzero(gains.any(axis=0))
        yield {"term": active_terms, "hurdle": min_gains[active_terms]} | dict(
            zip(gain_columns, gains[:, active_terms])
        )

    schema = pa.schema(
        {"term": pa.int32()} | dict.fromkeys(("hurdle", *gain_columns), pa.float64())
    )
    best_gain = greatest(*map(F.sum, gain_columns)).alias("gain")
    totals = (
        map_batches(entries, compute_partial_gains, schema)
        .groupBy("term", "hurdle")
        .agg(best_gain)
    )
    eligible_terms = broadcast(totals.where("gain >= hurdle").select("term"))
    table = entries.join(eligible_terms, "term", "left_semi").toArrow().sort_by("row")
    terms, columns = np.unique(table["term"].to_numpy(), return_inverse=True)
    return terms, SparseMatrix(
        table["row"].to_numpy(),
        columns,
        table["value"].to_numpy(),
        (len(labels), len(terms)),
    )


def _select_terms(
    entries: DataFrame, labels: np.ndarray, llr_scores: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Run greedy forward selection until no term reduces the loss by more than expected by chance.

    Terms with a higher log-likelihood ratio need a smaller gain. Terms below their minimum gain are skipped until
    no candidates remain, then all are re-evaluated. Returns the selected terms and the weights, intercept first.
    """
    min_gains = np.maximum(math.log(len(labels)) + 3 - llr_scores / 2, 1)
    selected = []
    features = SparseMatrix(
        np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.float32), (len(labels), 0)
    )
    weights = fit_sparse_logistic(features, labels, _RIDGE, np.zeros(1))
    while True:
        n_selected = len(selected)
        terms, candidates = _collect_eligible_terms(
            entries, labels, features.margins(weights), min_gains
        )
        while (
            eligible := (
                gains := _compute_gains(candidates, labels, features.margins(weights))
            )
            >= min_gains[terms]
        ).any():
            terms = terms[eligible]
            candidates = candidates.where(eligible)
            best_term = int(terms[gains[eligible].argmax()])
            selected.append(best_term)
            min_gains[best_term] = np.inf
            features = features.beside(candidates.where(terms == best_term))
            weights = fit_sparse_logistic(
                features, labels, _RIDGE, np.append(weights, 0)
            )
        if len(selected) == n_selected:
            return selected, weights


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 12_000
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and learn terms from at most ``max_labelled`` with a ``toxic`` label.

    Every term that reduces the loss by more than expected by chance is selected, with no limit on their number.
    Scores depend only on the text. Without labels, every text scores slightly below 0.5.
    """
    character_model = fit_character_model(docs)
    sample = deobfuscate(
        sample_labelled_documents(docs, labels, "toxic", max_labelled), character_model
    )
    text_id = monotonically_increasing_id().alias("number")
    with staged(
        sample.select(text_id, "label", col("restored").alias("text"))
    ) as staged_sample:
        candidates, llr_scores = _find_candidate_terms(staged_sample)
        entries, row_labels = _build_feature_entries(
            _augment_with_word_dropout(staged_sample), candidates
        )
        with staged(entries) as staged_entries:
            selected, weights = _select_terms(staged_entries, row_labels, llr_scores)

    lexicon = Lexicon(
        [candidates.terms[index] for index in selected],
        candidates.clean_rates[selected],
    )
    return ToxicityModel(character_model, lexicon, float(weights[0]), weights[1:])


def _toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        "text", lambda texts: broadcast_model.value.scores(texts), pa.float64()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 for the whole ``text``, without a shuffle.

    Null and empty texts score the same as a text without toxic terms. Each row is scored independently,
    including duplicates. An existing ``score`` column is replaced; other columns pass through.
    """
    return docs.withColumn("score", _toxicity_score(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.where(_toxicity_score(docs, model) < threshold)
