"""The corpus operators applied to the whole tables of a folder, each as a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import byte_pairs, centroids, decontaminate, exact_dedup, hidden_markov, html_text, language_id, near_duplicates, packing, suffix_dedup, warc
from playlake.sources.lake import shared_work_dir
from playlake.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold of a document, by the CRC-32 of its id as text."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % folds


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 1024 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores all pages as deduplicated web archives and lists the records read back from them."""
    path = f"{shared_work_dir(spark)}/archives"
    warc.write_archives(_table(spark, tables_dir, "pages").select("page_id", "url", F.col("html").alias("payload")), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    found = html_text.extract_main_text(_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document by a model that a third of the documents is held out from."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language_id.fit_language_model(docs.where(~held_out))
    return language_id.identify_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each group of texts that are equal but for white space."""
    return exact_dedup.find_exact_duplicates(_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie inside passages of the benchmark, and of which items."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, _table(spark, tables_dir, "benchmark"))
    edges = F.transform("hit_spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    hit = F.aggregate(edges, F.lit(0).cast("long"), lambda a, b: a + b)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("found_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every document under links between sets of four-word shingles that share 85% or more."""
    found = near_duplicates.find_near_duplicates(_table(spark, tables_dir, "documents"), words=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is for a hidden Markov model that a tenth of the documents is held out from."""
    held_out = fold(F.col("doc_id"), 10) == 0
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("train"))
    found = hidden_markov.score_texts(docs, "train")
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of documents with smaller ids, and a digest of what is left."""
    found = suffix_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        (F.size("removed") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(_table(spark, tables_dir, "documents")))
    return found.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding among eight, with its distance to the centroid."""
    return centroids.cluster_vectors(_table(spark, tables_dir, "embeddings"))
