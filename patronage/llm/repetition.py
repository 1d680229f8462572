"""Quality rules from repetition: how much of a text stands inside word runs and lines that it repeats.

For word runs of several lengths, a rolling hash names the run that begins at each word of
a batch of texts. Runs of one text that share a hash are repeats; the words that repeats
cover are marked, so overlapping ones count once, and their characters are added up. A
run can only repeat if its beginning does, so each length looks at what the shorter one
left. Limits on the shares are those of the MassiveText corpus (Rae et al., 2021).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import map_texts, utf8
from patronage.llm.words import LETTERS, BatchWords, scattered

#: Largest share of a text's characters in repeated runs of so many words.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest shares of repeated lines: of all lines, and of all characters.
LINE_LIMIT, LINE_CHARS_LIMIT = 0.30, 0.20
SHORT_RUN = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
FACTOR = np.uint64(0xD6E8FEB86659FD93)
PART_BYTES = 2 << 20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "dup_line_chars", "n_repeat_words"]
SCHEMA = "id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", repeat_chars array<long>"


def _repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur twice or more, and which have occurred before."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    before = np.zeros(len(hashes), bool)
    before[order[1:][same]] = True
    twice = before.copy()
    twice[order[:-1][same]] = True
    return twice, before


def _covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a run of ``length`` words that begins at one of ``starts``."""
    change = np.zeros(n + 1, np.int64)
    change[starts] += 1
    change[starts + length] -= 1
    return np.cumsum(change[:-1]) > 0


def _repeated_lines(text: bytes) -> tuple[int, int, int]:
    """Lines with a word, those equal to an earlier one, and the characters in the words of these."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    if len(set(lines)) == len(lines):
        return len(lines), 0, 0
    seen, count, chars = set(), 0, 0
    for line in lines:
        if line in seen:
            count += 1
            chars += int(LETTERS[np.frombuffer(line, np.uint8)].sum())
        seen.add(line)
    return len(lines), count, chars


def repetition(texts: list[bytes]) -> dict[str, np.ndarray]:
    """For each text the ``COUNTS``, and ``repeat_chars``: characters in repeated runs of each length of ``RUN_LIMITS``.

    ``n_repeat_words`` counts words in three-word runs found twice or more, the first one
    included. ``repeat_chars`` and the line counts leave the first of its kind out.
    """
    words = BatchWords.of(texts)
    n, text_of = len(words.starts), words.texts()
    letters = LETTERS[words.data]
    chars = np.add.reduceat(letters, words.starts, dtype=np.int64) if n else np.zeros(0, np.int64)
    per_text = lambda values: np.bincount(text_of, values, len(texts)).astype(np.int64)
    total = lambda flags: np.add.reduceat(flags, words.text_starts, dtype=np.int64)
    lines = np.array([_repeated_lines(t) for t in texts], np.int64).reshape(-1, 3)
    found = {"n_words": np.diff(words.first), "word_chars": total(letters), "n_symbols": total(SYMBOLS[words.data])}
    found |= {"n_lines": lines[:, 0], "n_dup_lines": lines[:, 1], "dup_line_chars": lines[:, 2]}

    own = scattered(words.numbers())
    hashes = own + scattered(text_of) * FACTOR  # runs of two texts never count as equal
    live = np.arange(n)
    shares = []
    for length in range(2, max(RUN_LIMITS) + 1):
        hashes = hashes[: max(0, n - length + 1)] * FACTOR + own[length - 1 :]
        live = live[live < len(hashes)]
        live = live[text_of[live] == text_of[live + length - 1]]
        if length != SHORT_RUN and length not in RUN_LIMITS:
            continue
        twice, before = _repeats(hashes[live])
        if length == SHORT_RUN:
            found["n_repeat_words"] = per_text(_covered(live[twice], length, n))
        if length in RUN_LIMITS:
            shares.append(per_text(chars * _covered(live[before], length, n)))
        live = live[twice]
    return found | {"repeat_chars": np.stack(shares, axis=1)}


def repetition_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``repetition`` of every row of ``docs`` under its id. Null texts have no words; repeated and null ids keep a row each."""

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            found = repetition(utf8(batch.column(1)))
            shares = pa.array(list(found.pop("repeat_chars")), pa.list_(pa.int64()))
            return {"id": batch.column(0), **{c: pa.array(found[c]) for c in COUNTS}, "repeat_chars": shares}

        return work

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_texts(chosen, make, SCHEMA, limit=PART_BYTES)


def quality_verdicts(counts: DataFrame) -> DataFrame:
    """``repetition_counts`` with ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 50 words, or more than half of them in
    repeated three-word runs. It is kept if it passes them and stays within all limits.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    within = (F.col("n_dup_lines") <= LINE_LIMIT * F.col("n_lines")) & (F.col("dup_line_chars") <= LINE_CHARS_LIMIT * F.col("word_chars"))
    for i, limit in enumerate(RUN_LIMITS.values()):
        within &= F.col("repeat_chars")[i] <= limit * F.col("word_chars")
    return counts.withColumns({"base_failed": base_failed, "kept": ~base_failed & within})
