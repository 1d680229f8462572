"""Finding credentials in text with fixed patterns and a linear-chain conditional random field.

The patterns find assignments, access keys and long hexadecimal strings. A conditional
random field, taught with those spans on a bounded sample, tags every word as begin, inside
or outside of a secret by its shape, its neighbours and how technical the whole text looks,
and so finds secrets that no pattern covers.

Every word of every text is scored and tagged. Features are numbers that numpy finds for all
words of a text at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import map_texts, texts

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(
    r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
FEATURES = 1 << 14
#: Documents with and without a pattern's signs that a fit takes at most, and the longest text among them.
SAMPLE_DOCS = 4_000
SAMPLE_TEXT_BYTES = 16 << 10
#: Most words of an example of the fit.
LONGEST_EXAMPLE = 24
#: Characters that are looked at together, about, to bound memory.
PIECE = 1 << 16
SPACE = re.compile(r"\s")
BLANK, LETTER, CAPITAL, DIGIT, EDGE, SIGN, OTHER = range(7)


def _kind(c: str) -> int:
    if c.isspace():
        return BLANK
    if c > "\x7f" or "a" <= c <= "z":
        return LETTER
    if c.isalnum():
        return CAPITAL if c.isalpha() else DIGIT
    return EDGE if c in "\"'.,;:()[]{}<>" else SIGN if c in "=_/+" else OTHER


#: Kind of each character; those beyond the last white space of Unicode are letters.
KIND = np.array([_kind(chr(i)) for i in range(0x3002)], np.uint8)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all pattern matches, leftmost first and not overlapping within a kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)


def _numbers(name: int, values: np.ndarray) -> np.ndarray:
    """Feature numbers of the values that one property takes."""
    return (_mixed(values.astype(np.uint64) * np.uint64(16) + np.uint64(name)) >> np.uint64(40)).astype(np.int64) % FEATURES


def _piece_words(text: str) -> np.ndarray:
    """One column for each word: start, end, notable, eighths of digits, look, length, variety, first letters, word, shape.

    Notable words may be part of a secret: with a digit or sign inside, capitals after small letters, or very long.
    """
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    kind = KIND[np.minimum(chars, len(KIND) - 1)]
    bounds = np.flatnonzero(np.diff(kind != BLANK, prepend=False, append=False))
    starts, ends = bounds[::2], bounds[1::2]
    if not len(starts):
        return np.zeros((10, 0), np.int64)
    before = np.concatenate((np.zeros(1, np.uint8), kind[:-1]))
    core = (kind != BLANK) & (kind != EDGE)
    size = np.add.reduceat(core, starts, dtype=np.int64)
    digits = np.add.reduceat(kind == DIGIT, starts, dtype=np.int64) * 8 // np.maximum(size, 1)
    marks = (kind == DIGIT) | (kind == SIGN) | (kind == CAPITAL) & (before == LETTER)
    notable = np.logical_or.reduceat(marks, starts) | (ends - starts >= 24)
    variety = np.bitwise_count(np.bitwise_or.reduceat(np.where(core, np.uint64(1) << (chars & 63).astype(np.uint64), np.uint64(0)), starts)) // 3

    runs = np.flatnonzero((kind != before) & (kind != BLANK))  # every word begins with one
    first = np.searchsorted(runs, starts)
    place = np.arange(len(runs)) - np.repeat(first, np.diff(first, append=len(runs)))
    shape = np.add.reduceat(np.where(place < 12, _mixed(kind[runs] * 16 + place + 1), np.uint64(0)), first)

    small = chars + np.where(kind == CAPITAL, 32, 0)
    at = np.arange(len(chars)) - np.repeat(np.concatenate(([0], starts)), np.diff(starts, prepend=0, append=len(chars)))
    word = np.add.reduceat(np.where(kind != BLANK, _mixed(small + (at << 21)), np.uint64(0)), starts)
    letters, begin = np.zeros(len(starts), np.uint64), starts + (kind[starts] == EDGE)
    for k in range(4):
        letter = np.where(begin + k < ends, chars[np.minimum(begin + k, len(chars) - 1)], 0)
        letters = _mixed(letters + letter.astype(np.uint64))
    length = np.ceil(np.log2(np.minimum(size, 63) + 1)).astype(np.int64)
    numbers = (_numbers(1, shape), _numbers(2, length * 16 + digits), _numbers(3, variety * 16 + digits), _numbers(4, letters))
    return np.stack([starts, ends, notable, digits, *numbers, word.view(np.int64), shape.view(np.int64)])


@dataclass
class Words:
    """All words of some texts: (start, end) of each in its text, the text's place, which are notable, and eleven feature numbers."""

    spans: np.ndarray
    text: np.ndarray
    notable: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        joined, sizes = "\n".join(texts), np.array([len(t) for t in texts], np.int64)
        parts, start = [], 0
        while start < len(joined) or not parts:
            gap = SPACE.search(joined, start + PIECE)
            stop = gap.start() if gap else len(joined)
            parts.append(_piece_words(joined[start:stop]))
            parts[-1][:2] += start
            start = stop
        table = np.concatenate(parts, axis=1)
        begin = np.cumsum(sizes + 1) - sizes - 1
        text = np.searchsorted(begin, table[0], side="right") - 1
        notable, digits = table[2] > 0, table[3]
        # How many words per notable word each text has, as a power of four.
        rarity = sizes // (6 * np.maximum(np.bincount(text, notable, len(texts)).astype(np.int64), 1))
        technical = np.array([n.bit_length() // 2 for n in rarity.tolist()], np.int64)[text]
        word, shape = (row.view(np.uint64) for row in table[8:])
        follows = text[1:] == text[:-1]
        before, after = (np.zeros((2, len(text)), np.uint64) for _ in range(2))
        for k, values in enumerate((word, shape)):
            before[k, 1:], after[k, :-1] = np.where(follows, values[:-1], 0), np.where(follows, values[1:], 0)
        beside = [_numbers(7, before[0]), _numbers(8, before[1]), _numbers(9, after[0]), _numbers(10, after[1])]
        own = [_numbers(0, np.zeros(len(text))), *table[4:8], _numbers(5, technical), _numbers(6, technical * 16 + digits)]
        return cls((table[:2] - begin[text]).T, text, notable, np.stack(own + beside))

    def runs(self, places: np.ndarray) -> list[np.ndarray]:
        """``places`` of words cut into runs that follow each other in one text."""
        if not len(places):
            return []
        return np.split(places, np.flatnonzero((np.diff(places) > 1) | (np.diff(self.text[places]) > 0)) + 1)

    def examples(self, secret: np.ndarray) -> list[np.ndarray]:
        """Places to learn from: each ``secret`` or notable word with a neighbour on both sides, and as many words at regular distances."""
        chosen = self.notable | secret
        chosen[:: max(1, len(chosen) // max(1, int(chosen.sum())))] = True
        near, follows = chosen.copy(), self.text[1:] == self.text[:-1]
        near[1:] |= chosen[:-1] & follows
        near[:-1] |= chosen[1:] & follows
        return [run[:LONGEST_EXAMPLE] for run in self.runs(np.flatnonzero(near))]


def grouped(texts: list[str]) -> Iterator[list[str]]:
    """``texts`` in groups of about ``PIECE`` characters, or one longer text."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > PIECE:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


@dataclass
class SecretTagger:
    weights: np.ndarray  # feature x tag
    moves: np.ndarray  # tag x following tag

    def scores(self, words: Words) -> np.ndarray:
        """(words, tags) scores of all words."""
        total = np.zeros((len(words.spans), 3))
        for feature in words.features:
            total += self.weights.take(feature, axis=0)
        return total

    def tags(self, scores: np.ndarray) -> list[int]:
        """Best tags by the Viterbi algorithm, with an outside word before and after."""
        best, came = np.array([0, -np.inf, -np.inf]), []
        for row in scores:
            ways = best[:, None] + self.moves
            came.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + row
        tag, out = int((best + self.moves[:, OUTSIDE]).argmax()), []
        for row in reversed(came):
            out.append(tag)
            tag = int(row[tag])
        return out[::-1]

    def tagged(self, words: Words) -> list[tuple[int, int]]:
        """(place, tag) of all words that the best tags of their whole texts do not leave outside.

        A word whose lead for outside exceeds all that moves between tags can gain is outside in
        the best sequence, so the words between two such are decoded on their own, with the same result.
        """
        scores = self.scores(words)
        gain = (self.moves[:, 1:, None] - self.moves[:, :1, None]) + (self.moves[None, 1:, :] - self.moves[None, :1, :])  # before, tag, after
        unsure = np.flatnonzero(scores[:, OUTSIDE] - np.maximum(scores[:, BEGIN], scores[:, INSIDE]) <= gain.max() + 1e-9)
        out = []
        for run in words.runs(unsure):
            out += [(place, tag) for place, tag in zip(run.tolist(), self.tags(scores[run])) if tag != OUTSIDE]
        return out

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """Secrets that the model sees in one text."""
        return self.spans_of([text])[0]

    def spans_of(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """Secrets that the model sees in each text, without quotes and punctuation around them."""
        words = Words.of(texts)
        found: list[list[int]] = []
        last = (-1, -2)
        for place, tag in self.tagged(words):
            text, (start, end) = int(words.text[place]), words.spans[place].tolist()
            if tag == INSIDE and last == (text, place - 1):
                found[-1][2] = end
            else:
                found.append([text, start, end])
            last = (text, place)
        out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for text, start, end in found:
            word = texts[text][start:end]
            left = len(word) - len(word.lstrip("\"'.,;:()[]{}<>"))
            right = len(word.rstrip("\"'.,;:()[]{}<>"))
            if left < right:
                out[text].append((start + left, start + right, 3))
        return out


def all_spans(texts: list[str], tagger: SecretTagger | None) -> Iterator[list[tuple[int, int, int]]]:
    """Of each text the pattern spans, and those of the model that touch none of them."""
    for group in grouped(texts):
        seen = tagger.spans_of(group) if tagger else [[] for _ in group]
        for text, spans in zip(group, seen):
            base = pattern_spans(text)
            new = [s for s in spans if not any(s[0] < b[1] and b[0] < s[1] for b in base)]
            yield sorted(base + new, key=lambda s: (s[0], s[2]))


def fit_secret_tagger(sample: list[str], rounds: int = 200, rate: float = 0.1, penalty: float = 1e-4) -> SecretTagger | None:
    """Maximum likelihood fit by gradient steps on the ``examples`` of each text in ``sample``, tagged by the patterns."""
    features, tags = [], []
    for group in grouped(sample):
        words = Words.of(group)
        covered = np.full(len(words.text), -1)  # the pattern span that each word touches
        for text, spans in enumerate(map(pattern_spans, group)):
            first, last = np.searchsorted(words.text, (text, text + 1))
            for i, (start, end, _) in reversed(list(enumerate(spans))):
                a, b = np.searchsorted(words.spans[first:last, 1], start, side="right"), np.searchsorted(words.spans[first:last, 0], end)
                covered[first + a : first + b] = i
        for run in words.examples(covered >= 0):
            own = covered[run].tolist()
            features.append(words.features[:, run].T)
            tags.append([OUTSIDE if c < 0 else INSIDE if i and own[i - 1] == c else BEGIN for i, c in enumerate(own)])
    if not any(map(any, tags)):
        return None
    # Words lie by their place in their example, longest examples first: those at one place, and what follows them, are slices.
    order = sorted(range(len(tags)), key=lambda i: -len(tags[i]))
    n, counts = len(tags), [sum(len(t) > place for t in tags) for place in range(max(map(len, tags)))]
    starts = np.concatenate(([0], np.cumsum(counts))).tolist()
    flat = np.array([features[i][place] for place, k in enumerate(counts) for i in order[:k]])
    gold = np.eye(3)[[tags[i][place] for place, k in enumerate(counts) for i in order[:k]]]
    before = np.concatenate([np.arange(k) + start for start, k in zip(starts, counts[1:])] or [[]]).astype(np.int64)
    last = np.ones(len(flat), bool)
    last[before] = False
    gold_moves = gold[before].T @ gold[n:]
    gold_moves[OUTSIDE] += gold[:n].sum(axis=0)
    gold_moves[:, OUTSIDE] += gold[last].sum(axis=0)
    share = lambda x: x / x.sum(axis=1, keepdims=True)
    params = [np.zeros((FEATURES, 3)), np.zeros((3, 3))]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, rounds + 1):
        weights, moves = params
        scores = weights[flat].sum(axis=1)
        scores, jump = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(moves)
        ahead, back = np.zeros_like(scores), np.tile(jump[:, OUTSIDE], (len(flat), 1))
        for place, (start, k) in enumerate(zip(starts, counts)):
            come = ahead[starts[place - 1] :][:k] @ jump if place else jump[OUTSIDE]
            ahead[start : start + k] = share(come * scores[start : start + k])
        for start, following, k in reversed(list(zip(starts, starts[1:], counts[1:]))):
            after = slice(following, following + k)
            back[start : start + k] = share((back[after] * scores[after]) @ jump.T)
        chance = share(ahead * back)
        pair = ahead[before][:, :, None] * jump * (scores * back)[n:, None, :]
        moved = (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        moved[OUTSIDE] += chance[:n].sum(axis=0)
        moved[:, OUTSIDE] += chance[last].sum(axis=0)
        off = gold - chance
        slope = np.stack([np.bincount(flat.ravel(), np.repeat(off[:, k], flat.shape[1]), FEATURES) for k in range(3)], axis=1)
        slopes = [slope / n - penalty * weights, (gold_moves - moved) / n - penalty * moves]
        for p, g, m, s in zip(params, slopes, means, squares):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p += rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return SecretTagger(*params)


def train_secret_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> SecretTagger | None:
    """Fit on at most ``SAMPLE_DOCS`` documents with signs of a secret, and as many with digits, by a hash of their ids."""
    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
    marks = F.when(F.col("text").rlike("AKIA[A-Z0-9]{14}|[0-9a-f]{16}"), 1).when(F.col("text").rlike("[0-9]"), 0)
    marked = chosen.select("id", marks.alias("mark")).where("mark IS NOT NULL AND id IS NOT NULL")
    parts = [marked.where(F.col("mark") == m).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCS) for m in (1, 0)]
    ids = parts[0].union(parts[1]).select("id").distinct()
    return fit_secret_tagger([r["text"] for r in sorted(chosen.join(F.broadcast(ids), "id").collect())])


def secret_spans(docs: DataFrame, tagger: SecretTagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans): for every row of ``docs`` the secrets as (kind, start, end), in code points, ``end`` exclusive. Null text is empty."""
    sent = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in spans] for spans in all_spans(texts(batch.column(1)), sent.value)]
            return {"id": batch.column(0), "spans": pa.array(found, kind)}

        return work

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_texts(chosen, make, "id long, spans array<struct<kind: string, start: long, end: long>>")
