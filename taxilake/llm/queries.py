"""Named jobs of this subpackage: each reads whole tables from a folder and returns one result."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.exact_copies import exact_copies
from taxilake.llm.fingerprints import edit_fingerprints
from taxilake.llm.manifest import leaf_digest, manifest, verified
from taxilake.llm.mixing import taken_words
from taxilake.llm.near_duplicates import near_duplicates
from taxilake.llm.neighbours import nearest
from taxilake.llm.packing import pack_documents, with_checksums
from taxilake.llm.perplexity import quality_scores
from taxilake.llm.pseudonyms import hide_personal_data
from taxilake.llm.repeated_passages import without_repeated_passages
from taxilake.llm.secret_scan import find_secrets
from taxilake.llm.token_files import read_tokens, write_tokens
from taxilake.llm.whitening import whitened, whole_numbers
from taxilake.workspace import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: 85 % of five-word shingles in common."""
    return near_duplicates(_table(spark, folder, "documents"), percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity under trusted text, its language's limit, and whether it is accepted."""
    scored = quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select("doc_id", "lang", "perplexity", "limit", "accepted")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of at most 2048: which piece of a document lies where."""
    return with_checksums(pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources at target weights takes."""
    return taken_words(_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, access keys and other secrets."""
    return find_secrets(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as compressed token ids, and what reading the files gives back."""
    path = f"{run_folder(spark, 'token-files')}/tokens"
    write_tokens(_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how it compares with an edited text and the next document."""
    return edit_fingerprints(_table(spark, folder, "documents"))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms for personal data, under a key for demonstration; real uses pass their own."""
    return hide_personal_data(_table(spark, folder, "documents"), key=b"demonstration key")


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one already holds in strings of 50 bytes, and what is left."""
    return without_repeated_passages(_table(spark, folder, "documents")).drop("kept_text")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts that are equal but for blanks, and which of them stays."""
    # As a pattern, the path may name one file or a folder of files to the stream.
    return exact_copies(spark, f"{folder}/documents.parque[t]", run_folder(spark, "exact-copies"))


def tamper_check(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of all documents, and whether it shows that every fifth text was put in lower case."""
    docs = _table(spark, folder, "documents")
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    claim = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, leaf_digest(changed)).otherwise(F.col("leaf"))
    leaves = docs.withColumn("leaf", leaf_digest()).select("doc_id", "source", "leaf", claim.alias("claim"))
    return verified(manifest(leaves), "claim")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their 16 leading components, in steps of 1/64 and with variance 1."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", whole_numbers("embedding", scale=64, shift=1_000_000))
    return whitened(vectors, components=16).withColumn("deviation", F.col("deviation").cast("long"))
