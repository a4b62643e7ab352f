"""Jobs that apply the corpus operators to the tables of one data folder.

Each job takes ``(spark, data_dir)``, reads the whole table it works on and
returns one row per document, page or conversation.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import (
    chat_masks,
    grid_quantizer,
    katz_model,
    line_rules,
    main_text,
    merge_trees,
    order_minhash,
    phrase_parsing,
    piece_codec,
    target_resampling,
    token_records,
    web_archive,
    word_search,
)
from slotwise.session import prepare, run_dir

#: Rows handed to a Python worker at once; texts can be long.
ROWS_PER_BATCH = "1000"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table, with batches to Python workers kept small enough for long texts.

    Shuffle files go as soon as a query ends, so that a job of several written
    tables needs disk for its largest step only.
    """
    prepare(spark).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document and their decoded text, as counts and digests."""
    coded = piece_codec.encode_and_decode(
        read_table(spark, data_dir, "documents"), model_path or tokenizer_file("piece_bpe_32k.model")
    )
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_byte_pairs(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Byte-pair ids of every document and their decoded text, as counts and digests."""
    coded = merge_trees.encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer_path or tokenizer_file("byte_bpe_50k.json")
    )
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether line-first cleaning keeps it."""
    cleaned = line_rules.clean_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "cleaned.*").drop("text")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items they come from."""
    found = word_search.find_benchmark_words(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def write_token_ids(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token ids of all documents as binary records and describe what the files hold."""
    folder = run_dir(spark, "token-records")
    token_records.write_records(
        read_table(spark, data_dir, "documents"), folder, tokenizer_path or tokenizer_file("word_bpe_49k.json"), end_id
    )
    read = token_records.read_records(spark, folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page, then read each capture back through the index."""
    pages, folder = read_table(spark, data_dir, "pages"), run_dir(spark, "web-archive")
    web_archive.write_archive(pages, folder)
    records = web_archive.read_captures(pages, folder, id_col="page_id")
    return records.select(
        F.col("record").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def format_chats(turns: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Format conversations for training and describe what the formatted text and its loss mask hold."""
    path = tokenizer_path or tokenizer_file("byte_bpe_50k.json")
    read = chat_masks.read_conversations(chat_masks.format_conversations(turns, path), path)
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a tenth of them, by checksum of the id, is held out of training."""
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "katz-model")
    model = katz_model.fit(docs.where(remainder != 0), folder)
    return katz_model.score(docs, model, folder).select(
        "doc_id",
        (remainder == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document, named by the smallest document id in it."""
    return order_minhash.near_duplicates(read_table(spark, data_dir, "documents")).drop("text_key")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that stand elsewhere too."""
    left = phrase_parsing.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def draw_benchmark_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents by how much their words resemble those of the benchmark."""
    drawn = target_resampling.resample(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        run_dir(spark, "target-resampling"),
    )
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of every embedding, its error and that of its label, and a digest of the codebooks."""
    codes, codebooks = grid_quantizer.compress(
        read_table(spark, data_dir, "embeddings"), run_dir(spark, "vector-codes")
    )
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
