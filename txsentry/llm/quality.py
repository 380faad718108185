"""Document quality by attention-based multiple-instance learning.

A label says whether a document is good, not which passage makes it so. Each
document is therefore a bag of passages. Every passage is described by how its kinds
of characters follow each other and by how much it repeats itself, and encoded by a
small network. Gated attention, learned from the document labels alone, weighs the
passages, and the weighted mean of their encodings gives the score. So a page that
turns into junk half-way can be told by that half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsentry.llm.arrow import text_slices, utf8_bytes

PASSAGE_BYTES = 1500
SLICE_BYTES = 2 << 20
SLOT_BITS = 12
SLOTS = 1 << SLOT_BITS
# Kinds of bytes: vowels, other small letters, capitals, digits, white space, line ends, beyond ASCII, then punctuation.
GROUPS = [b"aeiouy", b"bcdfghjklmnpqrstvwxz", bytes(range(65, 91)), b"0123456789", b" \t", b"\r\n", bytes(range(128, 256)),
          b".", b",", b"!?", b"'\"", b"|", b"#$%&*+=@^~", b"-_/\\", b"()[]{}<>", b":;"]
KIND = np.full(256, len(GROUPS), np.uint8)
for _kind, _group in enumerate(GROUPS):
    KIND[list(_group)] = _kind
N_KINDS = len(GROUPS) + 1
N_FEATURES = N_KINDS * N_KINDS + 3


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A feature row for each passage of all texts, and each text's first passage. An empty text is one passage."""
    raw, offsets = utf8_bytes(texts)
    sizes = np.diff(offsets)
    count = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.cumsum(count) - count
    text = np.repeat(np.arange(len(sizes)), sizes)
    passage = (first[text] + (np.arange(len(raw)) - offsets[text]) // PASSAGE_BYTES).astype(np.int64)
    n, kind = int(count.sum()), KIND[raw].astype(np.int64)
    inside = passage[1:] == passage[:-1]
    pair = passage[:-1] * N_KINDS ** 2 + kind[:-1] * N_KINDS + kind[1:]
    features = np.zeros((n, N_FEATURES), np.float32)
    features[:, :-3] = np.bincount(pair[inside], minlength=n * N_KINDS ** 2).reshape(n, -1)
    length = np.bincount(passage, minlength=n).astype(np.float32)
    features[:, :-3] = np.sqrt(features[:, :-3] / np.maximum(length, 1)[:, None])
    # The share of 8-byte strings that the passage has had before; repeated words and lines raise it. How many are
    # different follows from how many of ``SLOTS`` places they hit (linear counting).
    if len(raw) > 8:
        strings = np.lib.stride_tricks.sliding_window_view(raw, 8).copy().view(np.uint64).reshape(-1)
        slot = (strings * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        whole = passage[7:] == passage[:-7]
        hit = np.zeros((n, SLOTS), bool)
        hit.reshape(-1)[(passage[:-7] * SLOTS + slot)[whole]] = True
        different = -SLOTS * np.log1p(-hit.mean(axis=1) * (1 - 1 / SLOTS))
        total = np.bincount(passage[:-7][whole], minlength=n)
        features[:, -3] = np.where(total > 0, 1 - different / np.maximum(total, 1), 0)
    features[:, -2] = np.log1p(length) / 8
    features[:, -1] = np.repeat(np.log1p(sizes) / 12, count)
    return features, first


@dataclass
class AttentionModel:
    """The learned weights; ``mean`` and ``scale`` standardise the features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, x = self.weights, (features - self.mean) / self.scale
        bag = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
        encoded = np.tanh(x @ w["encode"] + w["encode_bias"])
        view, gate = np.tanh(encoded @ w["view"]), 1 / (1 + np.exp(-encoded @ w["gate"]))
        weight = (view * gate) @ w["attend"]
        weight = np.exp(weight - np.maximum.reduceat(weight, first)[bag])
        weight /= np.add.reduceat(weight, first)[bag]
        pooled = np.add.reduceat(weight[:, None] * encoded, first, axis=0)
        score = 1 / (1 + np.exp(-(pooled @ w["score"] + w["score_bias"])))
        return {"x": x, "bag": bag, "encoded": encoded, "view": view, "gate": gate, "weight": weight,
                "pooled": pooled, "score": score}

    def gradients(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict:
        """Of the weighted logistic loss."""
        w, f = self.weights, self.forward(features, first)
        error = (f["score"] - labels) * importance
        d_pooled = error[:, None] * w["score"]
        d_encoded = f["weight"][:, None] * d_pooled[f["bag"]]
        d_weight = (f["encoded"] * d_pooled[f["bag"]]).sum(axis=1)
        d_attention = f["weight"] * (d_weight - np.add.reduceat(f["weight"] * d_weight, first)[f["bag"]])
        d_mixed = d_attention[:, None] * w["attend"]
        d_view = d_mixed * f["gate"] * (1 - f["view"] ** 2)
        d_gate = d_mixed * f["view"] * f["gate"] * (1 - f["gate"])
        d_encoded += d_view @ w["view"].T + d_gate @ w["gate"].T
        d_hidden = d_encoded * (1 - f["encoded"] ** 2)
        return {"encode": f["x"].T @ d_hidden, "encode_bias": d_hidden.sum(axis=0), "view": f["encoded"].T @ d_view,
                "gate": f["encoded"].T @ d_gate, "attend": (f["view"] * f["gate"]).T @ d_attention,
                "score": f["pooled"].T @ error, "score_bias": error.sum()}


def fit(texts: pa.Array, labels: np.ndarray, width: int = 24, steps: int = 200, seed: int = 7,
        decay: float = 1e-3) -> AttentionModel:
    """Fit the model on labelled texts by Adam; both classes count alike. With one class or none, it is undecided."""
    parts = [passages(part) for part in text_slices(texts, SLICE_BYTES)] or [(np.zeros((1, N_FEATURES)), np.zeros(1, int))]
    bases = np.cumsum([0, *(len(part[0]) for part in parts)])
    features = np.concatenate([part[0] for part in parts]).astype(np.float64)
    first = np.concatenate([part[1] + base for part, base in zip(parts, bases)])
    random = np.random.default_rng(seed)
    shapes = {"encode": (N_FEATURES, width), "encode_bias": (width,), "view": (width, width), "gate": (width, width),
              "attend": (width,), "score": (width,), "score_bias": ()}
    weights = {name: random.normal(0, 1 / np.sqrt(shape[0]), shape) if len(shape) == 2 else np.zeros(shape)
               for name, shape in shapes.items()}
    weights["attend"] = random.normal(0, 0.1, width)
    model = AttentionModel(features.mean(axis=0), features.std(axis=0) + 0.02, weights)
    good = labels.mean() if len(labels) else 0
    if not 0 < good < 1:
        return model
    importance = np.where(labels == 1, 0.5 / good, 0.5 / (1 - good)) / len(labels)
    momentum = {name: np.zeros(shape) for name, shape in shapes.items()}
    square = {name: np.zeros(shape) for name, shape in shapes.items()}
    for step in range(1, steps + 1):
        for name, slope in model.gradients(features, first, labels, importance).items():
            slope = slope + decay * weights[name]
            momentum[name] = 0.9 * momentum[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope ** 2
            change = momentum[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
            weights[name] = weights[name] - 0.02 * change
    return model


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality", max_documents: int = 4000, max_chars: int = 200_000) -> AttentionModel:
    """Fit on a sample of at most ``max_documents`` labelled rows, chosen by a hash of the id.

    The sample takes no texts over ``max_chars``, so its size is bounded; rows without a label are left
    out. ``labels`` has the ids and the labels, 0 or 1.
    """
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).dropna()
              .orderBy(F.xxhash64("id"), "label").limit(max_documents))
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    sample = (texts.filter(F.length("text") <= max_chars).join(F.broadcast(chosen), "id")
              .orderBy(F.xxhash64("id"), "label").limit(max_documents).toArrow())
    texts = sample["text"].combine_chunks()
    return fit(texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks),
               np.asarray(sample["label"]).astype(float))


def quality_score(text: Column, model: AttentionModel) -> Column:
    """How likely each whole text is a good one, 0 to 1; NULL counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = [model.forward(*passages(part))["score"] for part in text_slices(batch, SLICE_BYTES)]
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return score.asNondeterministic()(text)
