"""The operators applied to whole landed tables, each with the parameters used in production.

Every function takes a session and the folder that holds ``documents.parquet`` and the other
tables, and returns one row per document (or per query and rank) with plain digest columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import (
    decontamination,
    fingerprint_groups,
    language_id,
    line_dedup,
    neighbour_search,
    record_files,
    repetition,
    secret_scan,
    source_mixing,
    token_counts,
    toxicity,
    whitening,
)
from patronage.llm.batches import stored_order
from patronage.session import new_work_dir
from patronage.sources.tables import read_table

CONTEXT_TOKENS = 512
END_OF_DOCUMENT = 2
WEIGHTS = (3.0, 1.0, 2.0)


def line_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines with a word, those that repeat an earlier line of the corpus, and their numbers."""
    docs = read_table(spark, tables_dir, "documents")
    found = line_dedup.repeated_lines(docs).groupBy(F.col("id").alias("doc_id")).agg(
        F.count("*").alias("n_lines"), F.array_sort(F.collect_list(F.when(F.col("repeated"), F.col("line")))).alias("removed_lines")
    )
    removed = F.coalesce("removed_lines", F.array().cast("array<long>"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.size(removed).cast("long").alias("n_removed"), removed.alias("removed_lines")
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, exact tokens, whether they exceed the context, and how many characters fit into it."""
    tokenizer = token_counts.default_tokenizer("byte_bpe_50k.json")
    return token_counts.token_budgets(read_table(spark, tables_dir, "documents"), tokenizer, CONTEXT_TOKENS).withColumnRenamed("id", "doc_id")


def curriculum(place: int) -> source_mixing.Schedule:
    """Weights 3, 1, 2 in turn, each the mean of a line that rises over the run for one source and falls for the next."""
    weight = WEIGHTS[place % len(WEIGHTS)]
    ends = [0.5 * weight, 1.5 * weight]
    return source_mixing.Schedule([0.0, 1.0], ends if place % 2 else ends[::-1])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, in training order: its size, its source's size and target, the words taken, and where in the run it is first read."""
    plan = source_mixing.training_mix(read_table(spark, tables_dir, "documents"), curriculum)
    first = F.try_element_at("passes", F.lit(1))["position"].alias("position")
    rows = plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", first)
    return rows.orderBy(F.col("position").asc_nulls_last(), "doc_id")


def encoded_documents(spark: SparkSession, docs: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Write the documents' tokens to record files in a fresh shared folder and read them back, one row per record."""
    folder = new_work_dir(spark, "token-records")
    record_files.write_records(docs, token_counts.default_tokenizer("word_bpe_49k.json"), folder, END_OF_DOCUMENT, order=order)
    return record_files.read_records(spark, folder).withColumnRenamed("id", "doc_id")


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, as read back from its record: place in the token stream, tokens, and their checksum."""
    return encoded_documents(spark, read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: predicted language and its probability, learnt from three quarters of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = language_id.fold("doc_id", 4) == 2
    model = language_id.train_language_model(docs.where(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select(F.col("id").alias("doc_id"), (language_id.fold("id", 4) == 2).alias("held_out"), "lang_pred", "score")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each pattern it holds, a digest of their places, and all spans found."""
    docs = read_table(spark, tables_dir, "documents")
    found = secret_scan.secret_spans(docs, secret_scan.train_secret_tagger(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select(
        F.col("id").alias("doc_id"), *map(count, ("assign", "access", "hex")), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and a digest of the benchmark items found."""
    found = decontamination.benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("items", lambda i: i["item"])))
    hit = decontamination.hit_words()
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbour_search.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def _toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    learnt = language_id.fold("doc_id", 5) != 0
    return toxicity.train_toxicity_model(docs, read_table(spark, tables_dir, "labels").where(learnt))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: probability of being toxic, learnt from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    found = toxicity.toxicity_scores(docs, _toxicity_model(spark, docs, tables_dir))
    return found.select(F.col("id").alias("doc_id"), (language_id.fold("id", 5) == 0).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id of its near-duplicate group."""
    found = fingerprint_groups.fingerprint_groups(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def repetition_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, and whether it passes the quality rules."""
    found = repetition.quality_verdicts(repetition.repetition_counts(read_table(spark, tables_dir, "documents")))
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(F.col("id").alias("doc_id"), *base, "n_lines", "dup_line_chars", "repeat_chars")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding and component: its whitened coordinate, with how far the vector lies from the mean of all."""
    found = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    rows = found.select(F.col("id").alias("vec_id"), "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("place", "whitened"))
    share = F.col("explained")[F.col("place")].alias("explained")
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened", share, "identity_error")


def clean_of_toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` that the toxicity model does not predict to be toxic."""
    return toxicity.without_toxic(docs, _toxicity_model(spark, docs, tables_dir))


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate group."""
    return fingerprint_groups.keep_first_of_groups(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` that hold no benchmark passage."""
    return decontamination.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed_for_training(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` as the training run reads them."""
    return source_mixing.mixed_documents(docs, curriculum)


def written_as_records(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row per record, in the order that ``docs`` was stored in: its place in the token stream, tokens and checksum."""
    return encoded_documents(spark, docs, stored_order(docs))
