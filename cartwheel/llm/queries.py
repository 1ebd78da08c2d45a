"""Named queries over whole tables of documents, web pages and conversations.

Each takes the session and the folder of the tables; conversation rows come as
a DataFrame, so that callers can add their own.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import chats, decontamination, dedup, languages, main_text, min_hashes, near_duplicates, periodic_runs, repeats, sentencepieces, token_files, vector_codes
from cartwheel.llm.storage import if_small, stored
from cartwheel.session import fresh_dir


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def stored_token_ids(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents, store their ids, and say from the stored files where each one's ids are."""
    path = fresh_dir(spark, "token-ids")
    token_files.write_tokens(table(spark, tables, "documents"), path, tokenizer_file("byte_bpe_50k.json", tokenizers).decode())
    return token_files.read_tokens(spark, path)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it holds (as a hash of their ids)."""
    found = decontamination.find_passages(table(spark, tables, "documents").select("doc_id", "text"),
                                          table(spark, tables, "benchmark"), "found")
    n_hit = F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda total, span: total + span["words"])
    return (found.select("doc_id", "found.n_words", n_hit.alias("n_hit"), "found.items")
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (rows of conv_id, turn, role, text) for training, read them back and digest both sides.

    Rows of one turn number are ordered by role and text.
    """
    rows = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                F.coalesce("text", F.lit("")).alias("text"))))
    records = conversations.groupBy("conv_id").agg(rows.alias("messages"))
    read = chats.read_chats(chats.format_chats(chats.canonical_turns(records)))
    turns = F.array_join(F.transform("read.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("read.learned", "")
    return read.select("conv_id", F.size("read.turns").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.length("chat.text").cast("bigint").alias("formatted_chars"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(table(spark, tables, "documents").select("doc_id", "text"))


def unrepeated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the long strings that occur more than once anywhere."""
    found = repeats.without_repeats(table(spark, tables, "documents").select("doc_id", "text"), "found")
    return found.select("doc_id", "found.n_bytes", "found.n_removed", "found.n_spans", F.sha2("found.kept", 256).alias("kept_sha256"))


def exact_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """For each document the one that stays of all with its text up to white space."""
    documents = table(spark, tables, "documents").select("doc_id", "text")
    return dedup.exact_copies(documents.withColumn("text_sha256", F.sha2(dedup.one_space(F.col("text")), 256))).select(
        "doc_id", "keep_id", F.col("group_size").cast("bigint").alias("group_size"), "kept", "text_sha256")


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every web page."""
    pages = table(spark, tables, "pages")
    found = main_text.main_text(pages, main_text.train(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    documents = table(spark, tables, "documents").select("doc_id", "text", "lang")
    network = languages.train(documents.where(~languages.held_out()))
    return (languages.detect_language(documents.select("doc_id", "text"), network, "found")
            .select("doc_id", languages.held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score"))


def document_pieces(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents with a SentencePiece model; check decoding and the sentencepiece library's ids."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    found = sentencepieces.encode_pieces(table(spark, tables, "documents").select("doc_id", "text"), model, verify=True)
    return found.select("doc_id", "pieces.n_tokens", F.xxhash64("pieces.ids").alias("ids_hash"), "pieces.round_trip", "pieces.parity")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document how many runs it has, its strongest one, and hashes of all runs and of the text without repetitions."""
    found = periodic_runs.periodic_runs(documents.select("doc_id", "text"), "found")
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    best = periodic_runs.strongest(F.col("found.runs"))
    return (found.select("doc_id", "found", best.alias("best"))
            .select("doc_id", F.size("found.runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform("found.runs", lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
                    F.sha2("found.collapsed", 256).alias("collapsed_sha256")))


def vector_code_errors(spark: SparkSession, tables: str) -> DataFrame:
    """The code of every usable vector, its error and that of all vectors with its label, and a hash of the codebooks."""
    vectors = table(spark, tables, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.train_codebooks(vectors)
    numbers = ",".join(map(str, books.entries.ravel().tolist())) if books else ""
    coded = stored(vector_codes.encode_vectors(vectors, books, "found").select("vec_id", "label", "found.*"), "vector-codes").where("code is not null")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return (coded.join(if_small(labels), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")))


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one of them that stays."""
    return min_hashes.near_copies(table(spark, tables, "documents").select("doc_id", "text"))
