"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the tables) and returns the documents it
keeps; the last returns packed token sequences. All stages take texts of any length,
an empty table (and return one), and further columns of any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilake.llm.mixing import mixed_documents
from taxilake.llm.near_duplicates import near_duplicates
from taxilake.llm.packing import pack_documents
from taxilake.llm.perplexity import accepted_documents
from taxilake.llm.queries import tokenizer_file
from taxilake.llm.secret_scan import mask_secrets
from taxilake.llm.storage import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose perplexity under trusted text is within their language's limit; texts without words stay."""
    return accepted_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies: that with the smallest id.

    Texts without words, and rows without an id, stay. Rows that repeat an id share its fate.
    """
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with passwords and keys replaced by a marker; NULL texts stay NULL."""
    return mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents, so that each source fills its target share of words.

    Texts without words have no pieces. Rows without a source are a source of their own.
    """
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 2048, one row per piece of a document; an empty text is its end token."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", keep_one_of_copies),
    ("secret scan", hide_secrets),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written and read back for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
