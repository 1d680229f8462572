"""Per-document operators against brute force, the tokenizers library and held-out documents. All texts are made up."""

import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from patronage.llm import decontamination, fingerprint_groups, language_id, record_files, secret_scan, token_counts, toxicity

ODD = ["a", "th", "'", "'re", "'ll", " ", "  ", "\n", "é", "ß", "1", "23", "!", "<|endoftext|>", "<|endo", "\t", "\x1c", "\x85", "中文", "😀", "Σ", "ING", ".", "The", "İ", "́"]


def odd_texts(n, seed=1, most=9):
    rng = random.Random(seed)
    return ["".join(rng.choice(ODD) for _ in range(rng.randint(0, most))) for _ in range(n)]


def tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as f:
        return Tokenizer.from_file(path), f.read()


def test_every_prefix_has_the_librarys_token_count():
    library, spec = tokenizer("byte_bpe_50k.json")
    counter = token_counts.PrefixCounter(spec)
    for text in odd_texts(800) + ["x" * 3000, " " * 300 + "a"]:
        points = range(1, len(text) + 1) if len(text) < 60 else (1, 299, len(text))
        counts = counter.counts(text)
        assert [int(counts[i - 1]) for i in points] == [len(library.encode(text[:i], add_special_tokens=False).ids) for i in points], repr(text)


def test_word_encoder_gives_the_librarys_ids():
    library, spec = tokenizer("word_bpe_49k.json")
    batch = odd_texts(1500, seed=2)
    got = record_files.WordEncoder(spec).encode(batch)
    for text, ids in zip(batch, got):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_masked_checksums_follow_the_record_format():
    data = np.frombuffer(b"..123456789" + bytes(range(256)) * 2, np.uint8)

    def slow(part):
        crc = 0xFFFFFFFF
        for byte in part:
            crc ^= byte
            for _ in range(8):
                crc = crc >> 1 ^ (record_files.CASTAGNOLI if crc & 1 else 0)
        return crc ^ 0xFFFFFFFF

    assert slow(b"123456789") == 0xE3069283  # the published check value
    starts, sizes = np.array([2, 0, 5, 11, 3]), np.array([9, 64, 65, 500, 4])
    masked = [((c >> 15 | c << 17) + record_files.MASK) & 0xFFFFFFFF for c in (slow(data[a : a + n].tobytes()) for a, n in zip(starts, sizes))]
    assert record_files.masked_crcs(data, starts, sizes).tolist() == masked


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ["", " \n", "One", "one two", "A b c", "a b c d e a b c d", *odd_texts(200, 3, 30)]:
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        brute = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint_groups.fingerprint(text.encode(), 3) == brute


def test_benchmark_blocks_give_the_same_rows_as_one_search(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(1, text), (1, text), (1, "four five six"), (None, text), (None, None), (2, ""), (3, "six one")], "doc_id long, text string")
    rows = [("a", "one two three"), ("b", "three four five"), ("c", "nine"), ("d", "six"), (None, "five six"), ("e", None)]
    items = spark.createDataFrame(rows, "item_id string, text string")
    order = lambda found: sorted(repr((r["id"], r["n_words"], r["spans"], sorted(r["items"]))) for r in found.collect())
    whole = order(decontamination.benchmark_matches(docs, items, window=3))
    assert len(whole) == 7 and order(decontamination.benchmark_matches(docs, items, window=3, block_bytes=12)) == whole
    assert decontamination.without_contaminated(docs, items, window=3).orderBy("text").collect() == docs.where("doc_id IS NULL OR doc_id = 2").orderBy("text").collect()


def test_benchmark_search_finds_every_window():
    rng = random.Random(3)
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    for _ in range(150):
        pool = ["a", "b", "C", "dé", "9"][: rng.randint(1, 5)]
        make = lambda most: " ,"[rng.random() < 0.2].join(rng.choice(pool) for _ in range(rng.randint(0, most)))
        items, texts = [(str(i), make(9)) for i in range(rng.randint(0, 4))], [make(30) for _ in range(4)]
        block = decontamination.BenchmarkBlock.build([(n, t.encode()) for n, t in items], 3)
        counts, spans, found = decontamination._search_documents(block, [t.encode() for t in texts])
        for text, n, hit, names in zip(texts, counts, spans, found):
            own, inside, matched = words(text), set(), set()
            for name, item in items:
                item = words(item)
                k = min(3, len(item))
                for i in range(len(item) - k + 1 if item else 0):
                    for j in range(len(own) - k + 1):
                        if own[j : j + k] == item[i : i + k]:
                            inside |= set(range(j, j + k))
                            matched.add(name)
            assert (n, sorted(inside)) == (len(own), [w for s in hit for w in range(s["start"], s["until"])])
            assert {f["item"] for f in names} == matched


def test_secret_patterns_and_model():
    # Credentials here are invented.
    text = 'é token: secret = abc Password="Zx81Zx81Zx81" AKIA' + "Q7" * 9 + " " + "0af3" * 5 + " deadbeef"
    kinds = [(text[a:b], secret_scan.KINDS[k]) for a, b, k in secret_scan.pattern_spans(text)]
    assert kinds == [('Password="Zx81Zx81Zx81', "assign"), ("AKIA" + "Q7" * 9, "access"), ("0af3" * 5, "hex")]
    rng = random.Random(4)
    secret = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(32))
    sample = [f"the key of this is {secret()} and the year {rng.randint(1900, 2100)} was fine" for _ in range(200)]
    tagger = secret_scan.fit_secret_tagger(sample, rounds=60)
    new = f"the key of this is {secret()} and the year 1950 was fine"
    assert [new[a:b] for a, b, _ in tagger.spans(new)] == [m[0] for m in secret_scan.HEX.finditer(new)]
    assert tagger.spans("") == [] and secret_scan.fit_secret_tagger(["no signs"]) is None


def test_secret_model_tags_every_word_of_a_text():
    # Credentials here are invented. They are plain words: no digit or sign, no inner capital, not very long.
    rng = random.Random(7)
    letters = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    plain = lambda n: " ".join(letters(rng.randint(2, 8)) for _ in range(n))
    write = lambda: f"{plain(rng.randint(3, 30))} password: {letters(15)} {plain(rng.randint(3, 30))}"
    tagger = secret_scan.fit_secret_tagger([write() for _ in range(200)], rounds=60)
    texts = [write() for _ in range(20)] + [plain(40), "", " ".join(write() for _ in range(4000))]
    found = tagger.spans_of(texts)
    for text, spans in zip(texts, found):
        assert [s[:2] for s in spans] == [m.span() for m in secret_scan.ASSIGN.finditer(text)]
        words = secret_scan.Words.of([text])
        assert [text[a:b] for a, b in words.spans] == text.split()
        assert tagger.tagged(words) == [(i, tag) for i, tag in enumerate(tagger.tags(tagger.scores(words)) if text else []) if tag]


def test_toxicity_on_held_out_texts():
    rng = random.Random(5)
    plain = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(3000)]
    rude = ["zounderhead", "fopdoodle", "muckspout", "wandought", "dalcop"]  # stand in for insults
    write = lambda bad: " ".join(rng.choice(rude if bad and rng.random() < 0.05 else plain) for _ in range(150)).encode()
    model = toxicity.fit_toxicity_model([write(True) for _ in range(150)], [write(False) for _ in range(600)])
    right = [model.score(write(bad)) >= 0.5 for bad in (True,) * 50] + [model.score(write(False)) < 0.5 for _ in range(100)]
    assert np.mean(right) > 0.95
    assert 0 <= model.score(b"") <= 1 and 0 <= toxicity.fit_toxicity_model([], []).score(b"x") <= 1


@pytest.mark.parametrize("n_toxic, n_ordinary", [(200, 200), (400, 150)])
def test_toxicity_is_learnt_at_any_class_balance(n_toxic, n_ordinary):
    rng = random.Random(6)
    plain = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(3000)]
    rude = ["zounderhead", "fopdoodle", "muckspout", "wandought", "dalcop"]  # made up for the test, in place of insults
    write = lambda bad: " ".join(rng.choice(rude if bad and rng.random() < 0.05 else plain) for _ in range(150)).encode()
    model = toxicity.fit_toxicity_model([write(True) for _ in range(n_toxic)], [write(False) for _ in range(n_ordinary)])
    for bad in (True, False):
        texts = [write(bad) for _ in range(100)]
        assert np.mean([model.predicts(t, model.score(t)) == bad for t in texts]) > 0.9


def test_toxicity_scores_do_not_depend_on_the_sampled_share(spark, monkeypatch):
    rng = random.Random(9)
    plain = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(2000)]
    rude = ["zounderhead", "fopdoodle", "muckspout", "wandought", "dalcop"]  # made up for the test, in place of insults
    # Half of the toxic texts hold no sign, so the score of a text without signs is their share.
    write = lambda bad: " ".join(rng.choice(rude if bad and rng.random() < 0.1 else plain) for _ in range(60))
    rows = [(i, write(i % 8 == 0), int(i % 4 == 0)) for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    clean = [write(False).encode() for _ in range(100)]
    means = []
    for most in ({1: 5000, 0: 5000}, {1: 600, 0: 600}):
        monkeypatch.setattr(toxicity, "SAMPLE_DOCS", most)
        model = toxicity.train_toxicity_model(docs, docs)
        means.append(np.mean([model.score(t) for t in clean]))
        assert abs(model.score(b"") - 0.25) < 0.01
    assert abs(means[0] - 1 / 7) < 0.05 and abs(means[1] - means[0]) < 0.05


def test_without_a_fitted_model_scores_are_the_toxic_share_and_no_text_is_dropped(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, ""), (3, None)], "doc_id long, text string")
    model = toxicity.fit_toxicity_model([b"only toxic labels"] * 5, [])
    assert toxicity.without_toxic(docs, model).count() == 3
    assert [(r["score"], r["predicted"]) for r in toxicity.toxicity_scores(docs, model).collect()] == [(1.0, 1)] * 3


def test_toxicity_is_learnt_from_texts_of_any_length(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_TEXT_CHARS", 600)
    rng = random.Random(8)
    syllables = ["ka", "lo", "mi", "ten", "sur", "vo", "pra", "el", "din", "ost"]
    word = lambda: "".join(rng.choices(syllables, k=3))
    write = lambda bad: " ".join("zugwrecher" if bad and rng.random() < 0.1 else word() for _ in range(300))  # an invented insult
    rows = [(i, write(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.toxicity_scores(docs, toxicity.train_toxicity_model(docs, docs)).collect()
    assert sum(r["predicted"] == int(r["id"] % 4 == 0) for r in scores) >= 390


def test_language_buckets_and_unknown_text():
    assert len(language_id.buckets_of("")) == 0 and len(language_id.buckets_of("ab")) == 3
    empty = language_id.LanguageModel([], np.zeros((language_id.BUCKETS, 0)), np.zeros(0))
    assert empty.predict("word") == ("und", 0.0)


@pytest.mark.parametrize("doc_id", [0, 7, 123456])
def test_fold_is_the_checksum_of_the_id(spark, doc_id):
    row = spark.createDataFrame([(doc_id,)], "doc_id long").select(language_id.fold("doc_id", 4)).first()
    assert row[0] == zlib.crc32(str(doc_id).encode()) % 4
