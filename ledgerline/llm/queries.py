"""Corpus jobs over the input tables: each applies one operator to a whole table.

Every function takes (spark, input_dir), where ``input_dir`` holds the tables
as Parquet, and returns one DataFrame.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.html_text import extract
from ledgerline.llm.languages import fit_languages, identify
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.neighbours import nearest
from ledgerline.llm.packing import pack
from ledgerline.llm.pieces import decode, encode
from ledgerline.llm.quality import quality
from ledgerline.llm.secrets import find_secrets
from ledgerline.llm.substrings import remove_repeats
from ledgerline.llm.tokens import with_starts, write_token_files
from ledgerline.llm.toxicity import fit_chain, score

TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measures, base test and weak-supervision verdict of every document."""
    return quality(_table(spark, input_dir, "documents"))


def document_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Counts and positions of secrets in every document, weak ones where their counterparts occur."""
    found = find_secrets(_table(spark, input_dir, "documents"))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long")
    ordered = F.array_sort(F.transform(F.concat("strong", "linked"), lambda s: F.struct(s["start"], s["kind"], s["end"])))
    label = F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.col("strong_sha256").alias("base_sha256"),
        F.array_join(label, ",").alias("spans"),
    )


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Token counts, starts and checksums of all documents, read back from the files of their ids."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat = memoryview(ids.flatten().to_numpy().astype("<i4", copy=False)).cast("B")
            bounds = (4 * np.concatenate([[0], np.cumsum(batch.column("n_tokens"))])).tolist()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())], [*batch.schema.names[:3], "ids_crc32"])

    files = with_starts(write_token_files(_table(spark, input_dir, "documents"), _tokenizer_file()))
    return files.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def packed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 2048 tokens; every 32 of them hold the sources in the proportions of the corpus."""
    pieces = pack(_table(spark, input_dir, "documents"), _tokenizer_file())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def documents_without_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document after removing passages of 13 words or more that an earlier document has."""
    return remove_repeats(_table(spark, input_dir, "documents"), respace=True).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), F.size("factors").alias("n_factors")
    )


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """The number of shingles of every document and the group of near duplicates it belongs to."""
    return near_duplicates(_table(spark, input_dir, "documents"))


def document_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """The probability that each document is junk, and with it in view, that it is toxic."""
    docs = _table(spark, input_dir, "documents")
    labels = _table(spark, input_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    scored = score(docs, fit_chain(docs, labels, ["junk", "toxic"]), ["doc_id"])
    p = F.col("probabilities")
    return scored.select("row.doc_id", p[0].alias("p_junk"), p[1].alias("p_toxic"), (p[1] >= 0.5).alias("toxic"))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract(_table(spark, input_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and a checksum of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    decoded = decode(encode(_table(spark, input_dir, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", F.sha2("text", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding, by inner product."""
    return nearest(_table(spark, input_dir, "embeddings"), "vec_id % 20 = 0")


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest are held out."""
    docs = _table(spark, input_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out).select("text", "lang"))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
