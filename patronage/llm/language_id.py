"""Language identification by multinomial naive Bayes over hashed character n-grams.

A text's features are its runs of one to three lower-cased characters, hashed to a fixed
number of buckets. Training counts buckets per language over all labelled rows: each task
adds up its own texts and sends sums, which are added slice by slice. The matrix of log
probabilities has a fixed number of columns and a row per language, so it can be broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import SUMS, added_sums, map_texts, sum_slices, text_slices, texts

BUCKETS = 1 << 16
#: Most label values; labels are kept in the model, so their number must be bounded.
MAX_LANGUAGES = 500
UNKNOWN = "und"
#: Characters hashed at once, which bounds memory for very long texts.
CHUNK = 1 << 20


def buckets_of(text: str) -> np.ndarray:
    """Bucket of every run of one, two and three characters of ``text``."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.uint32)
    parts, mixed = [], np.zeros(len(codes), np.uint32)
    for n in range(min(3, len(codes))):
        mixed = mixed[: len(codes) - n] * np.uint32(0x9E3779B1) + codes[n:] + np.uint32(n + 1)
        parts.append((mixed ^ mixed >> np.uint32(15)) * np.uint32(0x85EBCA77) >> np.uint32(16))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def text_chunks(text: str):
    return (text[i : i + CHUNK] for i in range(0, len(text), CHUNK))


@dataclass
class LanguageModel:
    languages: list[str]
    log_likelihood: np.ndarray  # bucket x language
    log_prior: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        """Language and its posterior probability; ``und`` and 0 for a text without a letter."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        score = self.log_prior.copy()
        for chunk in text_chunks(text):
            counts = np.bincount(buckets_of(chunk), minlength=BUCKETS)
            used = np.flatnonzero(counts)
            score += counts[used] @ self.log_likelihood[used]
        best = int(score.argmax())
        return self.languages[best], float(1.0 / np.exp(score - score[best]).sum())


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Fit on every row of ``docs`` with a label; null texts and labels are skipped."""
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch in batches:
            for part in text_slices(batch, 1):
                found: dict[str, list[np.ndarray]] = {}
                for lang, text in zip(part.column(0).to_pylist(), texts(part.column(1))):
                    found.setdefault(lang, []).extend(map(buckets_of, text_chunks(text)))
                    rows[lang] = rows.get(lang, 0) + 1
                for lang, buckets in found.items():
                    total = np.bincount(np.concatenate(buckets), minlength=BUCKETS) if buckets else np.zeros(BUCKETS, np.int64)
                    sums[lang] = sums.get(lang, 0) + total
        for lang, total in sums.items():
            yield sum_slices(lang, rows[lang], total)

    found = added_sums(labelled.mapInArrow(count, SUMS))
    languages = sorted(found)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{len(languages)} languages; the model holds {MAX_LANGUAGES} at most")
    counts = np.stack([found[lang][1] for lang in languages], axis=1) if found else np.zeros((BUCKETS, 0))
    priors = np.array([found[lang][0] for lang in languages], float)
    smooth = counts + smoothing
    return LanguageModel(languages, np.log(smooth) - np.log(smooth.sum(axis=0)), np.log(priors / max(1.0, priors.sum())))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row of ``docs``; null texts and texts without a letter are ``und`` with score 0."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            found = [sent.value.predict(t) for t in texts(batch.column(1))]
            return {"id": batch.column(0), "lang_pred": pa.array([f[0] for f in found], pa.string()), "score": pa.array([f[1] for f in found], pa.float64())}

        return work

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_texts(chosen, make, "id long, lang_pred string, score double")


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds
