"""Exact token counts at every prefix of a text, for byte-level BPE tokenizers.

A byte-pair encoding is right if and only if every two neighbouring tokens are what the
merges make of those two tokens' bytes. So the last token of a prefix can be found from
the last tokens of shorter prefixes: it is the one token that ends there and fits the
token before it. One pass over a piece of text thus gives the token count of all of its
prefixes, and questions about truncation or budgets need no further encoding.

Texts are cut before each space that a word follows, where the split pattern always
cuts; what a unit adds to the count, character by character, is kept for the next time it occurs.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import accumulate, chain
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import map_texts, texts

#: The split pattern of byte-level BPE vocabularies.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
SPACE_RUN = re.compile(r" \s")
WORD_STARTS = re.compile(r"(?= \S)")
SPACES = regex.compile(r"\p{White_Space}{2,}")
CACHED_UNITS = 1_000_000
CACHED_PAIRS = 1_000_000


def byte_letters() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies, by rule."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PrefixCounter:
    """Token counts of text prefixes under one tokenizer file (its JSON text)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.tokens = {a + b for a, b in self.ranks} | {bytes([b]) for b in range(256)}
        self.longest = max(map(len, self.tokens))
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.after_space: dict[str, bytes] = {}

    def merged(self, data: bytes) -> list[bytes]:
        """What the merges make of a few bytes: the pair that was learnt first is joined first."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fits(self, before: bytes, token: bytes) -> bool:
        if len(self.fits) >= CACHED_PAIRS:
            self.fits.clear()
        known = self.fits[before, token] = self.merged(before + token) == ([before, token] if before else [token])
        return known

    def piece_counts(self, piece: str) -> list[int]:
        """Token count of each prefix of one piece, by character."""
        data = piece.encode()
        tokens, fits, most = self.tokens, self.fits, self.longest
        last, count, begin = [b""], [0], 0
        for end in range(1, len(data) + 1):
            # One token only can end here; the last one grown by a byte, or a short one, is the likeliest.
            for start in chain((begin,), range(end - 1, max(-1, end - most - 1), -1)):
                token = data[start:end]
                if token in tokens:
                    pair = (last[start], token)
                    if fits[pair] if pair in fits else self._fits(*pair):
                        last.append(token)
                        count.append(count[start] + 1)
                        begin = start
                        break
        if len(data) == len(piece):
            return count[1:]
        return [count[e] for e in accumulate(len(c.encode()) for c in piece)]

    def _plain_counts(self, text: str) -> list[int]:
        """Counts of all prefixes of a text without special tokens."""
        out: list[int] = []
        for piece in PIECES.findall(text):
            base = out[-1] if out else 0
            own = self.piece_counts(piece)
            if len(piece) == 3 and piece in ("'re", "'ve", "'ll"):
                own[1] = 2  # the pattern takes the apostrophe and a single letter as two pieces
            out += [base + n for n in own]
        for run in SPACES.finditer(text):
            if run.end() < len(text):  # a prefix that ends in the run sees it as one piece
                start = run.start()
                base = out[start - 1] if start else 0
                out[start : run.end()] = [base + n for n in self.piece_counts(run[0])]
                # counts beyond the run already stand on the pieces of the whole text
        return out

    def unit_counts(self, unit: str) -> list[int]:
        """Counts of all prefixes of a unit; a special token's string in it is one token."""
        if not self.special or "<" not in unit:
            return self._plain_counts(unit)
        out: list[int] = []
        done = ""
        for k, part in enumerate(self.special.split(unit)):
            base = out[-1] if out else 0
            if k % 2:
                inside = self._plain_counts(done + part)[len(done) :]
                before = out[-len(done) - 1] if len(out) > len(done) else 0
                out += [before + n for n in inside[:-1]] + [base + 1]
                done = ""
            else:
                out += [base + n for n in self._plain_counts(part)]
                done = part
        return out

    def _steps(self, unit: str) -> bytes:
        """What each character of a unit adds to the count, as 16-bit numbers."""
        counts = self.unit_counts(unit)
        return array("h", map(sub, counts, chain((0,), counts))).tobytes()

    def _word_steps(self, word: str) -> bytes:
        """Steps of a space and ``word``; letters and closing punctuation are pieces of their own."""
        known = self.after_space.get(word)
        if known is None:
            letters = word.rstrip(".,")
            if letters.isalpha():
                if letters != word:
                    known = self._word_steps(letters) + self._steps(word[len(letters) :])
                else:
                    counts = self.piece_counts(" " + word)
                    known = array("h", map(sub, counts, chain((0,), counts))).tobytes()
            else:
                known = self._steps(" " + word)
            self.after_space[word] = known
        return known

    def counts(self, text: str) -> np.ndarray:
        """Token counts of all prefixes of ``text``: entry i is for the first i + 1 characters."""
        if not text:
            return np.zeros(0, np.int32)
        cache = self.after_space
        if SPACE_RUN.search(text):
            first, *rest = WORD_STARTS.split(text)
            rest = [unit[1:] for unit in rest]
        else:
            first, *rest = text.split(" ")
        words = set(rest)
        if len(cache) > CACHED_UNITS:
            kept = {word: cache[word] for word in words if word in cache}
            cache.clear()
            cache.update(kept)
        for word in words.difference(cache):
            self._word_steps(word)
        steps = b"".join(chain((self._steps(first) if first else b"",), map(cache.__getitem__, rest)))
        return np.cumsum(np.frombuffer(steps, np.int16), dtype=np.int32)


@lru_cache(maxsize=1)
def shared_counter(tokenizer_json: str) -> PrefixCounter:
    """One counter for all tasks that a Python worker runs, so that known words stay known."""
    return PrefixCounter(tokenizer_json)


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prefix_token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, prefix_tokens array<int>): entry i is the exact token count of the text's first i + 1 characters."""
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def make():
        counter = shared_counter(spec.value)

        def work(batch: pa.RecordBatch) -> dict:
            found = [counter.counts(t) for t in texts(batch.column(1))]
            return {"id": batch.column(0), "prefix_tokens": pa.array(found, pa.list_(pa.int32()))}

        return work

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_texts(chosen, make, "id long, prefix_tokens array<int>")


def token_budgets(docs: DataFrame, tokenizer: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit, fitting_chars) for every row of ``docs``.

    ``fitting_chars`` is the length of the longest prefix of at most ``limit`` tokens, read
    from the prefix counts. A null text is an empty one, with 0 tokens.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def make():
        counter = shared_counter(spec.value)

        def work(batch: pa.RecordBatch) -> dict:
            whole = texts(batch.column(1))
            total, fitting = [], []
            for text in whole:
                counts = counter.counts(text)
                n = int(counts[-1]) if len(counts) else 0
                total.append(n)
                fitting.append(len(counts) if n <= limit else int(np.flatnonzero(counts <= limit)[-1]) + 1 if counts[0] <= limit else 0)
            return {
                "id": batch.column(0),
                "n_bytes": pa.array([len(t.encode()) for t in whole], pa.int64()),
                "n_tokens": pa.array(total, pa.int64()),
                "over_limit": pa.array([n > limit for n in total]),
                "fitting_chars": pa.array(fitting, pa.int64()),
            }

        return work

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_texts(chosen, make, "id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long")
