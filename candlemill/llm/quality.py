"""Document quality by attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only the bag has a label. Every passage is described by its characters, word
lengths and repetition, and encoded by a learned layer. Gated attention learns which passages decide, and the
attention-weighted mean of the encodings is scored. The network is fitted on a bounded sample of labelled documents;
scoring reads every passage of every document and needs no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from candlemill.llm.arrays import (
    Groups,
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
)
from candlemill.llm.examples import sample_labelled_docs
from candlemill.llm.frames import with_computed_columns, columns_to_numpy
from candlemill.llm.texts import Texts, hash_windows

# The kinds of bytes that are counted; all others are one more kind.
BYTE_CLASSES = (
    b"aeiouy",
    b"bcdfghjklmnpqrstvwxz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".",
    b",;:",
    b"!?",
    b"'\"`",
    b"()[]{}<>",
    b"-_=+~^",
    b"|/\\",
    b"#$%&*@",
    bytes(range(0x80, 0x100)),
)
# Word lengths in bytes are counted in the bands that begin here.
LENGTH_BINS = (1, 3, 4, 6, 9, 13, 21)
# Repetition is measured for phrases of so many words.
NGRAM_SIZES = (1, 3)
N_FEATURES = len(BYTE_CLASSES) + 1 + len(LENGTH_BINS) + 1 + len(NGRAM_SIZES) + 2


@dataclass(frozen=True)
class QualitySettings:
    """The size of the network and of its training."""

    max_examples: int = 12_000
    """The most labelled documents that are learned from."""
    max_bytes: int = 48 << 20
    """The most text that they may hold together, which bounds the passage features that are collected."""
    passage_words: int = 48
    hidden: int = 24
    attention: int = 12
    steps: int = 1200
    batch_documents: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class PassageBags:
    """One row of features per passage, and the bounds between the documents; each has at least one passage."""

    features: np.ndarray
    bounds: np.ndarray

    def chosen(self, documents: np.ndarray) -> PassageBags:
        """The bags of some documents."""
        sizes = np.diff(self.bounds)[documents]
        return PassageBags(
            self.features[concat_ranges(self.bounds[documents], sizes)],
            lengths_to_offsets(sizes),
        )

    def sums(self, per_passage: np.ndarray) -> np.ndarray:
        """Add values up by document."""
        return np.add.reduceat(per_passage, self.bounds[:-1])


def build_passage_bags(texts: Texts, passage_words: int) -> PassageBags:
    """Cut each text into near-equal passages of at most ``passage_words`` words, and describe them."""
    words = texts.words()
    n_passages = np.maximum(-(-words.counts() // passage_words), 1)
    bounds = lengths_to_offsets(n_passages)
    document = offsets_to_segment_ids(bounds)
    step = concat_ranges(np.zeros_like(n_passages), n_passages)
    first_words = (
        words.bounds[document] + step * words.counts()[document] // n_passages[document]
    )
    first_bytes = np.where(
        step == 0, texts.bounds[document], np.append(words.starts, 0)[first_words]
    )
    word_bounds = np.append(first_words, len(words))
    byte_bounds = np.append(first_bytes, len(texts.data))

    kind_of = np.full(256, len(BYTE_CLASSES), np.uint8)
    for kind, members in enumerate(BYTE_CLASSES):
        kind_of[list(members)] = kind
    hashes = words.hashes() + mix64(words.owners())
    repeats = [np.append(False, hashes[1:] == hashes[:-1])[: len(words)]]
    for width in NGRAM_SIZES:
        starts = words.window_starts(width)
        again = np.zeros(len(words), bool)
        again[starts] = True
        again[starts[Groups(hash_windows(hashes, width)[starts]).firsts()]] = False
        repeats.append(again)
    shares = [
        _category_fractions(kind_of[texts.data], len(BYTE_CLASSES) + 1, byte_bounds),
        _category_fractions(
            np.searchsorted(LENGTH_BINS, words.lengths, "right") - 1,
            len(LENGTH_BINS),
            word_bounds,
        ),
        *(_category_fractions(flags, 2, word_bounds)[:, 1:] for flags in repeats),
    ]
    sizes = np.column_stack([np.diff(word_bounds), np.diff(byte_bounds)])
    return PassageBags(
        np.hstack([np.sqrt(np.hstack(shares)), np.log1p(sizes)]).astype(np.float32),
        bounds,
    )


def _category_fractions(
    kinds: np.ndarray, n_kinds: int, bounds: np.ndarray
) -> np.ndarray:
    cells = np.repeat(n_kinds * np.arange(len(bounds) - 1), np.diff(bounds))
    cells += kinds
    counts = np.bincount(cells, minlength=n_kinds * (len(bounds) - 1)).reshape(
        -1, n_kinds
    )
    return counts / np.maximum(np.diff(bounds), 1)[:, None]


class AttentionForwardPass:
    """The network's activations on some bags, from which both scores and gradients are read."""

    def __init__(self, weights: dict[str, np.ndarray], bags: PassageBags) -> None:
        self.weights = weights
        self.bags = bags
        self.document = offsets_to_segment_ids(bags.bounds)
        self.encoded = np.tanh(
            bags.features @ weights["encode"] + weights["encode_bias"]
        )
        self.content = np.tanh(self.encoded @ weights["content"])
        self.gate = _sigmoid(self.encoded @ weights["gate"])
        energy = (self.content * self.gate) @ weights["attend"]
        raised = np.exp(
            energy - np.maximum.reduceat(energy, bags.bounds[:-1])[self.document]
        )
        self.attention = raised / bags.sums(raised)[self.document]
        self.pooled = bags.sums(self.attention[:, None] * self.encoded)
        self.scores = _sigmoid(self.pooled @ weights["score"] + weights["score_bias"])

    def gradients(self, labels: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean cross-entropy for every weight."""
        weights = self.weights
        errors = (self.scores - labels) / len(labels)
        blame = errors[self.document] * self.attention
        by_energy = blame * (
            (self.encoded - self.pooled[self.document]) @ weights["score"]
        )
        by_product = by_energy[:, None] * weights["attend"]
        by_content = by_product * self.gate * (1 - self.content**2)
        by_gate = by_product * self.content * self.gate * (1 - self.gate)
        by_encoded = (
            blame[:, None] * weights["score"]
            + by_content @ weights["content"].T
            + by_gate @ weights["gate"].T
        )
        by_input = by_encoded * (1 - self.encoded**2)
        return {
            "encode": self.bags.features.T @ by_input,
            "encode_bias": by_input.sum(axis=0),
            "content": self.encoded.T @ by_content,
            "gate": self.encoded.T @ by_gate,
            "attend": by_energy @ (self.content * self.gate),
            "score": errors @ self.pooled,
            "score_bias": errors.sum(keepdims=True),
        }


def init_weights(settings: QualitySettings) -> dict[str, np.ndarray]:
    """Random layers under an output layer of zeros, which scores everything 0.5."""
    random = np.random.default_rng(settings.seed)
    hidden = settings.hidden
    attention = settings.attention
    layers = {
        "encode": (N_FEATURES, hidden),
        "content": (hidden, attention),
        "gate": (hidden, attention),
    }
    weights = {
        name: random.normal(0, shape[0] ** -0.5, shape)
        for name, shape in layers.items()
    }
    zeros = {
        "encode_bias": hidden,
        "attend": attention,
        "score": hidden,
        "score_bias": 1,
    }
    return weights | {name: np.zeros(size) for name, size in zeros.items()}


@dataclass(frozen=True)
class QualityModel:
    """A fitted network, with the scaling of its features."""

    weights: dict[str, np.ndarray]
    centre: np.ndarray
    scale: np.ndarray
    passage_words: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Append ``score``, the chance of label 1, and the ``attention`` paid to each passage of ``text``.

        These replace input columns of the same names. Only the text is read, so equal texts get equal scores. A
        null text is scored as an empty one, which is a single empty passage. An empty table gives an empty table.
        """

        def judge(column):
            bags = build_passage_bags(Texts.of(column), self.passage_words)
            run = AttentionForwardPass(self.weights, self.scaled(bags))
            attention = pa.ListArray.from_arrays(
                bags.bounds.astype(np.int32), run.attention.astype(np.float32)
            )
            return [pa.array(run.scores.round(12)), attention]

        return with_computed_columns(
            docs, "text", judge, "score double, attention array<float>"
        )

    def scaled(self, bags: PassageBags) -> PassageBags:
        """Features as the network takes them."""
        return PassageBags((bags.features - self.centre) / self.scale, bags.bounds)


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Learn from the ``labelled_sample`` of ``docs`` and ``labels``. Without examples, every score is 0.5."""
    bags, targets = _collect_training_bags(
        sample_labelled_docs(docs, labels, settings.max_examples, settings.seed),
        settings,
    )
    weights = init_weights(settings)
    if not len(targets):
        return QualityModel(
            weights, np.zeros(N_FEATURES), np.ones(N_FEATURES), settings.passage_words
        )
    centre = bags.features.mean(axis=0, dtype=float)
    scale = bags.features.std(axis=0, dtype=float) + 0.05
    model = QualityModel(weights, centre, scale, settings.passage_words)
    _train(weights, model.scaled(bags), targets, settings)
    return model


def _collect_training_bags(
    examples: DataFrame, settings: QualitySettings
) -> tuple[PassageBags, np.ndarray]:
    """Describe, on the executors, as many whole examples as fit in ``max_bytes``, and fetch the features."""
    sizes = examples.select("doc_id", octet_length("text").alias("size")).filter(
        col("size") <= settings.max_bytes
    )
    # The window holds at most max_examples ids.
    so_far = F.sum("size").over(
        Window.orderBy(xxhash64("doc_id", lit(settings.seed)), "doc_id")
    )
    fitting = sizes.withColumn("so_far", so_far).filter(
        col("so_far") <= settings.max_bytes
    )

    def describe(column):
        bags = build_passage_bags(Texts.of(column), settings.passage_words)
        packed = Texts(
            bags.features.ravel().view(np.uint8), bags.bounds * bags.features[0].nbytes
        )
        return [packed.to_arrow().cast(pa.binary())]

    described = with_computed_columns(
        examples.join(broadcast(fitting), "doc_id", "left_semi"),
        "text",
        describe,
        "bag binary",
    )
    fetched = described.select("doc_id", "label", "bag").toArrow().sort_by("doc_id")
    packed = Texts.of(fetched["bag"])
    features = packed.data.view(np.float32).reshape(-1, N_FEATURES)
    return PassageBags(
        features, packed.bounds // (features.itemsize * N_FEATURES)
    ), *columns_to_numpy(fetched, "label")


def _train(
    weights: dict[str, np.ndarray],
    bags: PassageBags,
    labels: np.ndarray,
    settings: QualitySettings,
) -> None:
    """Adam on random batches of documents, with a rate that falls to zero."""
    random = np.random.default_rng(settings.seed)
    means = dict.fromkeys(weights, 0.0)
    squares = dict.fromkeys(weights, 0.0)
    for step in range(1, settings.steps + 1):
        batch = random.integers(len(labels), size=settings.batch_documents)
        rate = (
            settings.learning_rate
            * (1 - step / settings.steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in (
            AttentionForwardPass(weights, bags.chosen(batch))
            .gradients(labels[batch])
            .items()
        ):
            gradient += settings.weight_decay * weights[name]
            means[name] = 0.9 * means[name] + 0.1 * gradient
            squares[name] = 0.999 * squares[name] + 0.001 * gradient**2
            weights[name] -= rate * means[name] / (np.sqrt(squares[name]) + 1e-8)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
