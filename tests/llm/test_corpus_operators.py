"""Operators over whole tables against brute force, on small tables with nulls, repeats and clashing columns."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm import components, fingerprint_groups, line_dedup, neighbour_search, queries, record_files, source_mixing, token_counts
from patronage.llm.batches import stored_order
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, key string, id long, size int"


def table(spark, rows):
    """Documents with three extra columns whose names the operators also use."""
    return spark.createDataFrame([(*r, "k", -1, 0) for r in rows], DOCS)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}


def test_fingerprint_links_are_all_pairs_within_two_bits(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(40)]
    values = list({b ^ sum(1 << i for i in rng.sample(range(64), k)) for b in base for k in (0, 1, 2, 2, 3, 4)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    rows = spark.createDataFrame(list(zip(signed, range(len(values)))), "fp long, id long")
    got = {frozenset((r["u"], r["v"])) for r in fingerprint_groups.fingerprint_links(rows).collect()}
    n = len(values)
    assert got == {frozenset((i, j)) for i in range(n) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 2}


def test_near_duplicates_keep_the_smallest_id(spark):
    long = " ".join(f"word{i}" for i in range(300))
    docs = table(spark, [(5, long, None, "a"), (3, long + " more", "en", None), (3, long + " more", "en", None), (9, None, None, None), (8, "", "x", "b"), (None, long, None, "a"), (1, "alone here now", None, "a")])
    groups = {r["id"]: r["component_id"] for r in fingerprint_groups.fingerprint_groups(docs).collect()}
    assert groups[8] == groups[9] == 8 and groups[5] == groups[3] == 3 and groups[1] == 1
    kept = fingerprint_groups.keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 1, 3, 8]


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(2)
    pool = [f"w{i}" for i in range(60)]
    lines = [" ".join(rng.sample(pool, rng.randint(1, 12))) for _ in range(60)]
    for line in list(lines):
        words = line.split()
        words[rng.randrange(len(words))] = rng.choice(pool)
        lines.append(" ".join(rng.sample(words, len(words))))
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i * 6 : i * 6 + 6]), None, None) for i in range(20)] + [(50, None, None, None), (51, "", None, None), (52, " \n", None, None)]
    docs = table(spark, rows)
    sets = [(i, j, set(line.split())) for i, text, *_ in rows for j, line in enumerate((text or "").split("\n")) if line.split()]
    want = {(i, j): any(5 * len(s & t) >= 4 * len(s | t) for _, _, t in sets[:k]) for k, (i, j, s) in enumerate(sets)}
    assert {(r["id"], r["line"]): r["repeated"] for r in line_dedup.repeated_lines(docs).collect()} == want
    cleaned = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs).collect()}
    for i, text, *_ in rows:
        assert cleaned[i] == (None if text is None else "\n".join(line for j, line in enumerate(text.split("\n")) if not want.get((i, j))))


def test_repeated_lines_do_not_depend_on_how_many_candidates_come_first(spark):
    rng = random.Random(3)
    bases = [rng.sample([f"w{i}" for i in range(40)], 10) for _ in range(8)]
    lines = [" ".join(rng.sample([*base[: rng.randint(7, 10)], *rng.sample(base, 2)], 9)) for base in bases for _ in range(12)]
    rng.shuffle(lines)
    docs = table(spark, [(None if i == 5 else i // 2, "\n".join(lines[i * 8 : i * 8 + 8]), None, None) for i in (5, 0, 2, 4, 6, 8, 10, 12, 14, 16, 18, 20)])
    sets = [set(line.split()) for i in (5, 0, 2, 4, 6, 8, 10) for line in lines[i * 8 : i * 8 + 8]]
    want = sorted(any(5 * len(s & t) >= 4 * len(s | t) for t in sets[:k]) for k, s in enumerate(sets))
    for few, looked_at in ((1, 1), (1, 30), (4, 1024)):
        found = line_dedup.repeated_lines(docs, few=few, looked_at=looked_at)
        assert sorted(r["repeated"] for r in found.collect()) == want


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randint(0, 30)), None, rng.choice(["a", "b", "c", "c", "c", None])) for i in range(400)]
    docs = table(spark, rows + [(900, None, None, "a")])
    plan = source_mixing.training_mix(docs, queries.curriculum)
    got = plan.collect()
    assert sorted(map(str, got)) == sorted(map(str, plan.collect())) and len(got) == 401
    taken, target = defaultdict(int), {}
    for r in got:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] <= 2 * r["size"] and r["target"] <= 2 * r["source_size"] + 1e-6
        assert all(0 <= p["position"] <= 1 for p in r["passes"])
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in got))
    mixed = source_mixing.mixed_documents(docs, queries.curriculum)
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(taken.values())


def test_targets_share_out_what_a_small_source_cannot_give():
    assert source_mixing.targets([10, 100, 100], [3.0, 1.0, 2.0], 220, 2.0) == pytest.approx([20, 200 / 3, 400 / 3])
    assert source_mixing.targets([0], [1.0], 0, 2.0) == [0.0]


def test_records_round_trip_in_order_of_id(spark, tmp_path):
    import zlib

    from tokenizers import Tokenizer

    rows = [(7, "the cat\nsat", None, None), (-2, None, None, None), (3, "", None, None), (5, "x" * 5000, None, None), (None, "lost", None, None), (4, "Ünïcode <|endoftext|>!", None, None)]
    path, folder = token_counts.default_tokenizer("word_bpe_49k.json"), f"file://{tmp_path}/records"
    record_files.write_records(table(spark, rows), path, folder, 2, files=3)
    got = sorted(tuple(r) for r in record_files.read_records(spark, folder).collect())
    start, want = 0, []
    for i, text, *_ in sorted(r for r in rows if r[0] is not None):
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_records_follow_the_training_order(spark, tmp_path):
    rows = [(i, f"text number {i} " * (1 + i % 5), "ab"[i % 2], i) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, text_hash int").withColumn("_read", F.lit(1))
    schedule = lambda place: source_mixing.Schedule([0.0, 1.0], [1.0 - place, float(place)])
    mixed = source_mixing.mixed_documents(docs, schedule)
    assert mixed.columns == docs.columns
    mixed.write.parquet(str(tmp_path / "mixed"))
    files = sorted(n for n in os.listdir(tmp_path / "mixed") if n.startswith("part"))
    run = [r["doc_id"] for name in files for r in spark.read.parquet(str(tmp_path / "mixed" / name)).coalesce(1).collect()]
    folder, stored = f"file://{tmp_path}/records", spark.read.parquet(str(tmp_path / "mixed"))
    path = token_counts.default_tokenizer("word_bpe_49k.json")
    index = record_files.write_records(stored, path, folder, 2, files=4, order=stored_order(stored))
    records = record_files.read_records(spark, folder).orderBy("start").collect()
    assert [r["id"] for r in records] == run != sorted(run)
    assert sum(i % 2 for i in run[: len(run) // 2]) < sum(i % 2 for i in run[len(run) // 2 :])  # the second source comes late
    found = record_files.records_at(index.where("id % 7 = 3").orderBy(F.rand(1)), folder).collect()
    assert sorted((r["id"], zlib.crc32(np.array(r["tokens"], "<u4").tobytes())) for r in found) == sorted((r["id"], r["ids_crc32"]) for r in records if r["id"] % 7 == 3)


def test_damaged_record_is_an_error(spark, tmp_path):
    folder = f"file://{tmp_path}/records"
    record_files.write_records(table(spark, [(1, "a few words", None, None)]), token_counts.default_tokenizer("word_bpe_49k.json"), folder, 2, files=1)
    name = next(n for n in os.listdir(tmp_path / "records") if n.endswith(".bin"))
    data = bytearray((tmp_path / "records" / name).read_bytes())
    data[-6] ^= 1  # damaged on purpose
    (tmp_path / "records" / name).write_bytes(data)
    with pytest.raises(Exception, match="checksum"):
        record_files.read_records(spark, folder).collect()


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 32)).astype(np.float32)
    x[100] = x[200] = x[300]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5100, [0.0] * 32), (5200, [float("nan")] * 32), (5300, [1.0, None])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in neighbour_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["score"], r["vec_id"]))
    hits = 0
    for q in range(0, 3000, 100):
        far = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        best = sorted((d, i) for i, d in enumerate(far) if i != q)[:10]
        assert got[q] == sorted(got[q]) and all(abs(far[i] - d) < 1e-12 for d, i in got[q])
        hits += len({i for _, i in best} & {i for _, i in got[q]})
    assert hits >= 0.9 * 300 and set(got) == set(range(0, 3000, 100))
    assert [i for _, i in got[100]][:2] == [200, 300]


@pytest.mark.parametrize("n_rows, spread", [(15, None), (3000, 0.02)], ids=["few rows", "rows round one direction"])
def test_every_query_gets_all_neighbours_there_are(spark, n_rows, spread):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(n_rows, 64)) if spread is None else rng.normal(size=64) + spread * rng.normal(size=(n_rows, 64))
    stray = rng.normal(size=(40, 64))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    asked = spark.createDataFrame([(10_000 + i, v.tolist()) for i, v in enumerate(stray)] + [(3, x[3].tolist())], vectors.schema)
    got = defaultdict(list)
    for r in neighbour_search.nearest_neighbours(vectors, asked).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    assert {q: len(set(found)) for q, found in got.items()} == {q: 10 for q in [3, *range(10_000, 10_040)]} and 3 not in got[3]


def test_exact_candidates_hold_the_nearest_rows():
    rng = np.random.default_rng(8)
    x, asked = rng.normal(size=(700, 16)).round(1) + 100, rng.normal(size=(600, 16)).round(1) + 100
    x[50:80] = x[50]
    block = neighbour_search.ExactBlock(np.arange(600), asked, 10)
    met = block.candidates(x, np.arange(700))
    far = np.sqrt(((asked[:, None] - x) ** 2).sum(axis=2))
    far[np.arange(600), np.arange(600)] = np.inf
    assert met[far <= np.sort(far, axis=1)[:, 9:10]].all() and not met[np.arange(600), np.arange(600)].any() and met.mean() < 0.1


QUERIES = [
    queries.line_duplicates, queries.document_token_counts, queries.source_mix, queries.token_records, queries.document_languages,
    queries.document_secrets, queries.benchmark_contamination, queries.document_toxicity, queries.near_duplicate_groups,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_queries_return_every_document_once_and_stand_empty_tables(spark, tmp_path, query):
    folder = data_dir("sf0.001")
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert query(spark, str(tmp_path)).count() == 0
    ids = [r["doc_id"] for r in query(spark, folder).select("doc_id").collect()]
    assert sorted(ids) == sorted(r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect())


def test_languages_on_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, data_dir()).where("held_out").join(docs, "doc_id").where("lang IS NOT NULL AND lang_pred != 'und'")
    rows = found.collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.9 * len(rows)
