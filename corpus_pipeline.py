"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept, with all their
columns, and is written as a table before the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import jobs, line_rules, order_minhash, phrase_parsing, piece_codec, word_search
from slotwise.session import run_dir


def _with_text(docs: DataFrame, row: str, text: Column) -> list[Column]:
    """The columns of documents, taken from the struct ``row``, with another text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return [(new[c] if c in new else F.col(row)[c]).alias(c) for c in docs.columns]


def keep_sound_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Clean documents line by line and drop those that are junk."""
    judged = line_rules.clean_lines(docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("text")))
    # A filter on the verdict would compute it once more than this does.
    kept = F.explode(F.filter(F.array("cleaned"), lambda c: c["kept"])).alias("cleaned")
    return judged.select("row", kept).select(_with_text(docs, "row", F.col("cleaned.text")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return order_minhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand elsewhere too out of the texts."""
    rest = F.struct(*(F.col(c) for c in docs.columns if c != "text")).alias("row")
    left = phrase_parsing.remove_repeats(docs.select(rest, "text"), id_col="row", as_text=True)
    return left.select(_with_text(docs, "row", F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    whole = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = word_search.find_benchmark_words(whole, jobs.read_table(spark, data_dir, "benchmark"), id_col="row")
    return found.where("n_hit = 0").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, and the text they decode to."""
    return piece_codec.encode_and_decode(docs, jobs.tokenizer_file("piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_sound_documents),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = jobs.read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
