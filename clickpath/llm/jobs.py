"""Corpus jobs: each applies one operator to the stored tables under a folder.

``folder`` holds the tables as ``<folder>/<table>.parquet``: ``documents`` (doc_id,
text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.storage import fresh_folder
from clickpath.llm.decontamination import contained_items
from clickpath.llm.mixing import mix_sources
from clickpath.llm.near_duplicates import fingerprint_hex, near_duplicate_groups
from clickpath.llm.nearest_vectors import nearest_vectors
from clickpath.llm.personal_data import KINDS, personal_spans
from clickpath.llm.quality import fit_quality_model, quality_score
from clickpath.llm.repetition import repetition_signals
from clickpath.llm.samples import fold
from clickpath.llm.secret_scan import PATTERNS, secret_spans
from clickpath.llm.token_count import UnigramVocabulary, token_count
from clickpath.llm.toxicity import fit_toxicity_model, toxicity_score
from clickpath.llm.web_archive import capture_history, read_captures, write_archives
from clickpath.sources import read_table


def _span_text(spans: Column) -> Column:
    """Spans as comma-joined kind:start:end."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _sorted(spans: Column, kinds: Sequence[str], *, by_kind: bool) -> Column:
    """Spans by kind and start, or by start and kind; kinds count in the given order."""
    names = F.array(*map(F.lit, kinds))

    def keyed(s: Column) -> Column:
        keys = [F.array_position(names, s["kind"]).cast("int"), s["start"]]
        first, second = keys if by_kind else keys[::-1]
        return F.struct(first.alias("first"), second.alias("second"), s.alias("span"))

    return F.transform(F.array_sort(F.transform(spans, keyed)), lambda k: k["span"])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), words=3, max_bits=2)
    return groups.select("doc_id", fingerprint_hex("print").alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the plain forms, and all spans."""
    found = read_table(spark, folder, "documents").select("doc_id", personal_spans("text").alias("s"))
    known, every = F.col("s.known"), F.concat("s.known", "s.added")
    return found.select(
        "doc_id",
        *[_count(known, kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_span_text(known), 256).alias("base_sha256"),
        _span_text(_sorted(every, KINDS, by_kind=True)).alias("spans"),
    )


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures and the verdict for every document."""
    return read_table(spark, folder, "documents").select("doc_id", repetition_signals("text").alias("s")).select("doc_id", "s.*")


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read them back and list the captures in history order."""
    pages = read_table(spark, folder, "pages")
    path = fresh_folder(spark, "archives")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return capture_history(read_captures(spark, path)).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "url", "captured"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_quality_model(docs, labels.filter(fold("doc_id", 3) != 1))
    return _scored(docs, fold("doc_id", 3) == 1, quality_score("text", model))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the known formats, and all spans."""
    found = secret_spans(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[_count(F.col("known"), kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(_span_text(F.col("known")), 256).alias("base_sha256"),
        _span_text(_sorted(F.concat("known", "random"), [*PATTERNS, "random"], by_kind=False)).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_toxicity_model(docs, labels.filter(fold("doc_id", 5) != 0))
    return _scored(docs, fold("doc_id", 5) == 0, toxicity_score("text", model))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with every source at an equal share, in random order."""
    return mix_sources(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens in every document, by a vocabulary file (by default the one in ``$TOKENIZER_DIR``)."""
    pieces = UnigramVocabulary.from_file(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return read_table(spark, folder, "documents").select("doc_id", token_count("text", pieces).alias("n_tokens"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.filter("id % 20 = 0"), 20)
