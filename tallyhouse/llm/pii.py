"""Detect and redact personally identifiable information (PII).

High-recall patterns generate overlapping candidate spans, boosted trees score each from its format and
context, and a per-kind threshold on the calibrated probability selects the spans to redact. Well-formed
email addresses, IPv4 addresses, card numbers and international phone numbers are always redacted.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from tallyhouse.llm.batches import map_batches, map_texts, lengths_to_offsets
from tallyhouse.llm.boosting import BoostedTrees, fit_boosted_trees
from tallyhouse.llm.corpus import sample_by_hash
from tallyhouse.llm.logistic import fit_logistic, sigmoid
from tallyhouse.llm.pii_candidates import (
    KINDS,
    Span,
    find_base_spans,
    find_candidate_spans,
    extract_span_features,
)

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "is_base": pa.bool_(),
    }
)
_CANDIDATES_SCHEMA = pa.schema(
    {
        "place": pa.int64(),
        "kind": pa.string(),
        "label": pa.float64(),
        "features": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class PiiDetector:
    """Boosted-tree span classifier with Platt scaling and a probability threshold for each PII kind."""

    trees: BoostedTrees
    intercept: float
    slope: float
    thresholds: dict[str, float]

    def find(self, texts: list[str]) -> list[list[dict]]:
        """Return the findings for each text, sorted by kind and then start offset."""
        candidates = [find_candidate_spans(text) for text in texts]
        features = [
            extract_span_features(text, span)
            for text, spans in zip(texts, candidates)
            for span in spans
        ]
        margins = (
            self.trees.margins(np.array(features, float)) if features else np.zeros(0)
        )
        probs = np.split(
            sigmoid(self.intercept + self.slope * margins),
            lengths_to_offsets(list(map(len, candidates)))[1:],
        )
        return [self._select(*args) for args in zip(texts, candidates, probs)]

    def _select(
        self, text: str, candidates: list[Span], probs: np.ndarray
    ) -> list[dict]:
        """Select all base spans, then add non-overlapping candidates that meet their threshold, longest first."""
        selected = [(span, 1.0, True) for span in find_base_spans(text)]
        covered = np.zeros(len(text), bool)
        for span, *_ in selected:
            covered[span.start : span.end] = True
        for span, prob in sorted(
            zip(candidates, probs),
            key=lambda pair: (pair[0].start - pair[0].end, -pair[1]),
        ):
            if (
                prob >= self.thresholds[span.kind]
                and not covered[span.start : span.end].any()
            ):
                covered[span.start : span.end] = True
                selected.append((span, prob, False))
        selected.sort(
            key=lambda finding: (KINDS.index(finding[0].kind), finding[0].start)
        )
        return [
            span._asdict() | {"probability": prob, "is_base": is_base}
            for span, prob, is_base in selected
        ]


def _build_labelled_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield batches with one labelled row per candidate span.

    ``place`` holds the text's hash in the high 32 bits and the candidate's index in the low 32 bits.
    """
    for batch in batches:
        rows = []
        for example in batch.to_pylist():
            text = example["text"] or ""
            true_spans = {
                Span(span["kind"], span["start"], span["end"])
                for span in example["spans"] or ()
                if span
            }
            text_hash = zlib.crc32(text.encode()) >> 1
            for index, span in enumerate(find_candidate_spans(text)):
                features = list(map(float, extract_span_features(text, span)))
                rows.append(
                    (
                        text_hash << 32 | index,
                        span.kind,
                        float(span in true_spans),
                        features,
                    )
                )
        if rows:
            yield dict(zip(_CANDIDATES_SCHEMA.names, zip(*rows)))


def _find_best_threshold(
    probs: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the optimum for calibrated probabilities."""

    def cost(threshold: float) -> tuple[float, float]:
        accepted = probs >= threshold
        weighted_errors = (
            false_negative_cost * labels[~accepted].sum() + (1 - labels[accepted]).sum()
        )
        return weighted_errors, abs(threshold - 1 / (1 + false_negative_cost))

    return float(min(np.linspace(0.1, 0.9, 17), key=cost))


def train_pii_detector(
    examples: DataFrame, max_candidates: int = 50_000, false_negative_cost: float = 2.0
) -> PiiDetector:
    """Train a detector on ``text`` and its annotated ``spans`` (kind, start, end), treating nulls as empty.

    At most ``max_candidates`` labelled candidates are collected to the driver. About 75% of the texts are
    used to fit the trees. The rest are held out for calibration and threshold tuning, where a false
    negative costs ``false_negative_cost`` times as much as a false positive.
    Raises ``ValueError`` if either split is empty.
    """
    candidates = map_batches(
        examples.select("text", "spans"), _build_labelled_candidates, _CANDIDATES_SCHEMA
    )
    sample = sample_by_hash(candidates, "place", max_candidates).toArrow()
    held_out = (sample["place"].to_numpy() >> 32) % 4 == 0
    if held_out.all() or not held_out.any():
        raise ValueError(
            "The examples hold too few candidate spans to train and calibrate a detector."
        )
    features = np.stack(sample["features"].to_numpy())
    labels, kinds = sample["label"].to_numpy(), sample["kind"].to_numpy()

    trees = fit_boosted_trees(features[~held_out], labels[~held_out])
    margins, labels, kinds = (
        trees.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    intercept, (slope,) = fit_logistic(margins, labels, ridge=1.0)
    probs = sigmoid(intercept + slope * margins)
    thresholds = {
        kind: _find_best_threshold(
            probs[kinds == kind], labels[kinds == kind], false_negative_cost
        )
        for kind in KINDS
    }
    return PiiDetector(trees, intercept, slope, thresholds)


def find_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add a ``pii`` column with the findings in the full ``text``, without a shuffle.

    A finding has ``kind``, ``start`` and ``end`` (code points, end exclusive), ``probability`` and
    ``is_base``. Only base findings may overlap. Null and empty texts have no findings. Rows, including
    duplicates, are processed independently. Other columns pass through; an existing ``pii`` is replaced.
    """
    return docs.withColumn(
        "pii", map_texts("text", detector.find, pa.list_(_FINDING_TYPE))
    )


def _redact_text(text: str, findings: list[dict]) -> str:
    parts, cursor = [], 0
    for finding in sorted(findings, key=lambda finding: finding["start"]):
        if finding["start"] >= cursor:
            parts += [text[cursor : finding["start"]], f"[{finding['kind'].upper()}]"]
        cursor = max(cursor, finding["end"])
    return "".join(parts) + text[cursor:]


def redact_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace each finding in ``text`` with its kind, e.g. ``[EMAIL]``, merging overlaps and preserving nulls."""

    def redact(texts: list[str]) -> list[str]:
        return list(map(_redact_text, texts, detector.find(texts)))

    return docs.withColumn(
        "text", when(isnotnull("text"), map_texts("text", redact, pa.string()))
    )
