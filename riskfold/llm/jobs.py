"""Whole-table jobs: each reads the tables of ``root`` and returns one row per document, piece, page or match."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.bpe import encode_and_decode
from riskfold.llm.codebooks import compress_vectors
from riskfold.llm.extraction import extract_text
from riskfold.llm.fingerprints import compare_with_edits
from riskfold.llm.language_model import score_texts
from riskfold.llm.lexical import rank_documents
from riskfold.llm.mtree import exact_top_k
from riskfold.llm.packing import pack, token_pieces
from riskfold.llm.passages import remove_repeated_passages
from riskfold.llm.similarity import near_duplicates
from riskfold.llm.simhash import simhash_duplicates
from riskfold.llm.toxicity import fit_toxicity, score_toxicity
from riskfold.llm.warc import read_archives, write_archives


def tokenizer_path() -> str:
    """The word-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document piece in training sequences of 4,096 tokens."""
    pieces = token_pieces(_documents(spark, root), tokenizer_path(), keep_ids=False)
    return pack(pieces.select("doc.doc_id", "piece", "start", "length", "ids_crc32"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Size, digest and record type of every page, read back from the archives written for it."""
    records = read_archives(write_archives(spark.read.parquet(f"{root}/pages.parquet")))
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    coded = encode_and_decode(_documents(spark, root), tokenizer_path())
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once 13-word windows of earlier documents are removed."""
    left = remove_repeated_passages(_documents(spark, root))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of the held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet").where(~held_out))
    return score_toxicity(_documents(spark, root), model, score_col="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document: five-word shingles, similarity of 0.75 or more."""
    return near_duplicates(_documents(spark, root)).withColumnRenamed("id", "doc_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and how much it resembles that of an edited copy and of the next document."""
    return compare_with_edits(_documents(spark, root))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches, by inner product of 1/256 steps, of every 50th embedding among all others."""
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    vectors = (spark.read.parquet(f"{root}/embeddings.parquet").where(finite)
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))
    return exact_top_k(vectors, vectors.where("vec_id % 50 = 0"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page, without menus, notices, adverts, forms and comments."""
    pages = extract_text(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model that six sevenths of them train."""
    return score_texts(_documents(spark, root), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as eight codebook entries, with its error and that of all embeddings with the same label."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 4096))
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").where(F.col("embedding").isNotNull() & finite).select("vec_id", "label", steps.alias("vector"))
    codes, books = compress_vectors(vectors)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    two_digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry.cast("long"))), 2, "0"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.concat_ws("", two_digits).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return rank_documents(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def similar_fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document, and its group over fingerprints that differ in four bits at most."""
    found = simhash_duplicates(_documents(spark, root))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
