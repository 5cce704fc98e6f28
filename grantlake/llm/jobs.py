"""The text jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

Each applies one operator of this package, with its production settings, to all rows
of ``documents``, ``pages``, ``benchmark`` or ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm import (decontamination, language_model, line_dedup, ngram_join, packing, piece_ids, quality,
                           ranked_search, token_counts, token_files, toxicity, url_filter)
from grantlake.sinks.intermediate import shared_dir
from grantlake.sources.tables import read_table

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
CONTEXT_TOKENS = 2048


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filter.filter_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the context length."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_prefix_tokens(documents)
    n_tokens = F.element_at("prefix_tokens", -1).cast("long")
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > CONTEXT_TOKENS).alias("over_limit"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark items."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_spans(documents, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "hit_bytes")


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate cluster and the number of similar texts of every document."""
    return ngram_join.join_similar(read_table(spark, tables_dir, "documents"))


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base rules and the distribution verdict for every document."""
    judged = quality.judge_quality(read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("typical")).alias("kept"), "kind_distance", "word_distance")


def _fold_of(column: str, folds: int):
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def score_document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document under a model learned without one fold in seven."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return language_model.score_texts(documents, _fold_of("doc_id", 7) == 2)


def learn_toxic_terms(spark: SparkSession, tables_dir: str) -> toxicity.ToxicLexicon:
    """A lexicon from the labelled documents outside the held-out fold."""
    labels = read_table(spark, tables_dir, "labels").where(_fold_of("doc_id", 5) != 0).where("toxic in (0, 1)")
    # The bounded sample is drawn from the labels, so that only its texts are moved.
    labels = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(toxicity.MAX_LABELLED)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.learn_lexicon(documents.join(F.broadcast(labels), "doc_id"))


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a lexicon learned without the held-out fold."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, learn_toxic_terms(spark, tables_dir))
    return scored.select("doc_id", (_fold_of("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), CONTEXT_TOKENS)


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files and list the documents that the files hold."""
    path = shared_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path)
    return token_files.read_token_files(spark, path)


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document has."""
    deduped = line_dedup.remove_repeated_lines(read_table(spark, tables_dir, "documents"))
    return deduped.select("doc_id", "removed_lines", "text")


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-matching documents for every benchmark item."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return ranked_search.search(documents, read_table(spark, tables_dir, "benchmark"), k=10)


def encode_document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = piece_ids.encode_pieces(documents).select(
        "doc_id", "piece_ids", (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"), F.sha2("piece_ids", 256).alias("ids_sha256"))
    decoded = piece_ids.decode_pieces(encoded)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
