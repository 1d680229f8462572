"""Toxicity scores from compression lengths under two zstandard dictionaries.

One dictionary is trained on ordinary text. The other is the same with a part in front that
is trained on passages of toxic texts: those made of byte sequences that toxic texts use in
ever new surroundings and ordinary ones hardly at all. A window of text that compresses
better with the second holds such wording; all other windows come out alike. A logistic
curve over the differences, fitted on labelled documents that the dictionaries were not
made from, turns them into a probability.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import map_texts, utf8

#: Most labelled documents of each class that a fit takes, by a hash of their ids, and the longest stretch of each.
SAMPLE_DOCS = {1: 3_000, 0: 9_000}
SAMPLE_TEXT_CHARS = 16 << 10
#: Bytes in a sequence; the fewest surroundings that a peculiar one has, and how much more frequent it is in toxic text.
GRAM, SURROUNDINGS, RATIO = 5, 6, 10
PARTS = 7
WINDOW, STEP = 64, 48
ORDINARY_BYTES = 3_500
TOXIC_BYTES = 16_000


def _grams(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray]]:
    """A few joined texts at a time, to bound memory, with the sequence of ``GRAM`` bytes at each place as a number."""
    for i in range(0, len(texts), 64):
        joined = b"\0".join([b"", *texts[i : i + 64], b"\0" * GRAM])
        data = np.frombuffer(joined, np.uint8).astype(np.uint64)
        grams = np.zeros(len(data) - GRAM + 1, np.uint64)
        for k in range(GRAM):
            grams = grams << np.uint64(8) | data[k : k + len(grams)]
        yield joined, grams


def _peculiar(toxic: list[bytes], ordinary: list[bytes]) -> np.ndarray:
    """Sequences that toxic texts use in ``SURROUNDINGS`` places or more and at ``RATIO`` times the ordinary rate.

    Places with the same bytes on both sides count once, so a copied text adds nothing.
    """
    found, counts = [], []
    for part in range(PARTS):  # a share of all sequences at a time, to bound memory
        seen = [np.zeros(0, np.uint64)]
        for _, grams in _grams(toxic):
            at = np.flatnonzero(grams[GRAM:-GRAM] % np.uint64(PARTS) == part)
            around = (grams[at] * np.uint64(0x9E3779B97F4A7C15) ^ grams[at + 2 * GRAM]) * np.uint64(0xC2B2AE3D27D4EB4F)
            seen.append(np.unique(grams[at + GRAM] << np.uint64(24) | around >> np.uint64(40)))
        own, places = np.unique(np.unique(np.concatenate(seen)) >> np.uint64(24), return_counts=True)
        found.append(own[places >= SURROUNDINGS])
        counts.append(places[places >= SURROUNDINGS])
    found, counts = np.concatenate(found), np.concatenate(counts)
    found, counts = found[np.argsort(found)], counts[np.argsort(found)]
    against = np.zeros(len(found) + 1)
    for _, grams in _grams(ordinary):
        place = np.minimum(np.searchsorted(found, grams), max(0, len(found) - 1))
        against += np.bincount(np.where(found[place] == grams, place, len(found)), minlength=len(against)) if len(found) else 0
    scale = sum(map(len, toxic)) / max(1, sum(map(len, ordinary)))
    return found[counts > RATIO * scale * (against[:-1] + 0.5)]


def toxic_wording(toxic: list[bytes], ordinary: list[bytes]) -> bytes:
    """The toxic part of the dictionary: passages made of peculiar sequences, the commonest last, each mostly new."""
    peculiar = _peculiar(toxic, ordinary)
    if not len(peculiar):
        return b""
    passages: dict[bytes, int] = defaultdict(int)
    for joined, grams in _grams(toxic):
        place = np.minimum(np.searchsorted(peculiar, grams), len(peculiar) - 1)
        hit = np.flatnonzero(peculiar[place] == grams)
        first = np.flatnonzero(np.diff(hit, prepend=-GRAM) > GRAM)
        for start, end in zip(hit[first].tolist(), hit[np.append(first[1:], len(hit)) - 1].tolist() if len(hit) else []):
            passages[joined[start : end + GRAM]] += 1
    chosen, size, held = [], 0, set()
    for passage, count in sorted(passages.items(), key=lambda p: (-p[1], p[0])):
        own = {passage[i : i + GRAM] for i in range(len(passage) - GRAM + 1)}
        if count > 1 and b"\0" not in passage and size + len(passage) <= TOXIC_BYTES and 2 * len(own - held) > len(own):
            chosen.append(passage)
            size += len(passage) + 1
            held |= own
    return b" ".join(chosen[::-1])


@dataclass
class ToxicityModel:
    wording: bytes
    ordinary: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(6))
    prior: float = 0.0

    def __post_init__(self):
        self._compressors = None

    def __getstate__(self):
        return {**self.__dict__, "_compressors": None}

    def _sizes(self, window: bytes) -> int:
        toxic, plain = self._compressors
        return len(plain.compress(window)) - len(toxic.compress(window))

    def features(self, text: bytes) -> np.ndarray:
        """What the differences of all windows of a text say: an intercept, their mean, top values and share of gains."""
        if self._compressors is None:
            settings = zstandard.ZstdCompressionParameters(
                window_log=15, hash_log=13, chain_log=13, search_log=3, min_match=4, target_length=32,
                strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_dict_id=False,
            )
            made = []
            for content in (self.wording + self.ordinary, self.ordinary):
                held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                held.precompute_compress(compression_params=settings)
                made.append(zstandard.ZstdCompressor(dict_data=held, compression_params=settings))
            self._compressors = made
        gains = np.array([self._sizes(text[i : i + WINDOW]) for i in range(0, max(1, len(text) - WINDOW + STEP), STEP)], float)
        n = len(gains)
        top = np.sort(gains[np.argpartition(gains, -min(3, n))[-min(3, n) :]])
        return np.array([1.0, gains.mean(), top[-1], top.mean(), (gains >= 3).mean(), np.log(n)])

    def judges(self, text: bytes) -> bool:
        """Whether there is anything to tell from: a fitted model and a text that is not empty."""
        return bool(self.wording and text.strip())

    def score(self, text: bytes) -> float:
        """Probability that the text is toxic; the share of toxic training documents where nothing can be told."""
        if not self.judges(text):
            return self.prior
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))

    def predicts(self, text: bytes, score: float) -> bool:
        """Whether a text is to be dropped for this score. The share of toxic training documents alone condemns none."""
        return score >= 0.5 and self.judges(text)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.05, rounds: int = 50) -> np.ndarray:
    """Ridge logistic regression by Newton steps, on standardised columns; weights for the columns as given."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    mean[0], spread[0] = 0.0, 1.0
    z, w = (x - mean) / spread, np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    ridge[0, 0] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    out = w / spread
    out[0] = w[0] - (w[1:] * mean[1:] / spread[1:]).sum()
    return out


def fit_toxicity_model(toxic: list[bytes], ordinary: list[bytes], rates: tuple[float, float] = (1.0, 1.0)) -> ToxicityModel:
    """Dictionaries from two thirds of the texts of each class, the curve from the rest.

    ``rates`` are the shares of all toxic and all ordinary texts that were sampled. Scores
    are probabilities among all texts, whatever the shares.
    """
    everywhere = len(toxic) / rates[0], len(ordinary) / rates[1]
    prior = everywhere[0] / max(1.0, sum(everywhere))
    parts = [([t for i, t in enumerate(x) if i % 3], x[::3]) for x in (toxic, ordinary)]
    (toxic, toxic_rest), (ordinary, ordinary_rest) = parts
    if len(toxic) < 2 or len(ordinary) < 2:
        return ToxicityModel(b"", b"", prior=prior)
    samples = [t[i : i + 400] for t in ordinary for i in range(0, len(t), 400)]
    try:
        plain = zstandard.train_dictionary(ORDINARY_BYTES + 600, samples, k=32, d=6).as_bytes()[-ORDINARY_BYTES:]
    except zstandard.ZstdError:  # too little text to choose from
        plain = b" ".join(samples)[-ORDINARY_BYTES:]
    model = ToxicityModel(toxic_wording(toxic, ordinary), plain, prior=prior)
    if model.wording:
        x = np.array([model.features(t) for t in toxic_rest + ordinary_rest])
        model.weights = _logistic(x, np.repeat([1.0, 0.0], [len(toxic_rest), len(ordinary_rest)]))
        model.weights[0] += np.log(rates[1] / rates[0])
    return model


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on a bounded sample of the documents that ``labels`` marks 0 or 1.

    It takes ``SAMPLE_DOCS`` documents of each class, and of a long text a stretch of
    ``SAMPLE_TEXT_CHARS`` characters from a place that its id decides.
    """
    marked = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("toxic"))
    marked = marked.where("id IS NOT NULL AND toxic IN (0, 1)").dropDuplicates()
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spare = F.greatest(F.length("text") - SAMPLE_TEXT_CHARS, F.lit(0)) + 1
    stretch = F.substring("text", (F.pmod(F.xxhash64("id", F.lit("place")), spare) + 1).cast("int"), F.lit(SAMPLE_TEXT_CHARS))
    parts = []
    for value in (1, 0):
        # A threshold on the hash leaves little more than is wanted, however many tasks send their rows.
        share = min(1.0, (1.2 * SAMPLE_DOCS[value] + 200) / max(1, counts.get(value, 0)))
        near = marked.where((F.col("toxic") == value) & (F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))))
        chosen = near.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCS[value])
        rows = sorted(texts.where("text IS NOT NULL").join(F.broadcast(chosen), "id").select("id", stretch.alias("text")).collect())
        parts.append([r["text"].encode() for r in rows])
    toxic_rate, ordinary_rate = (min(1.0, SAMPLE_DOCS[value] / counts.get(value, 1)) for value in (1, 0))
    return fit_toxicity_model(*parts, rates=(toxic_rate, ordinary_rate))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, predicted) for every row of ``docs``; ``predicted`` is 1 from a score of 0.5.

    Null text is empty. Empty texts, and all texts if the labels did not allow a fit, score the
    share of toxic documents among the labelled ones.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            texts = utf8(batch.column(1))
            scores = [sent.value.score(t) for t in texts]
            predicted = [int(s >= 0.5) for s in scores]
            return {"id": batch.column(0), "score": pa.array(scores, pa.float64()), "predicted": pa.array(predicted, pa.int32())}

        return work

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_texts(chosen, make, "id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` less the rows whose text the model predicts to be toxic. Null texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def accepted(column: pa.Array) -> pa.Array:
        return pa.array([not sent.value.predicts(t, sent.value.score(t)) for t in utf8(column)], pa.bool_())

    return docs.where(accepted(F.col(text_col)))
