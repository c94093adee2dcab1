"""The operators applied to the stored tables; each query takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.llm.byte_bpe import decoder, encoder, read_file
from sensorkit.llm.chat import format_conversations, formatted_digests
from sensorkit.llm.decontaminate import contaminated
from sensorkit.llm.exact_dedup import exact_duplicates
from sensorkit.llm.language_id import identify_language, train_language_model
from sensorkit.llm.lexical_search import search
from sensorkit.llm.line_dedup import remove_repeated_lines
from sensorkit.llm.mixing import mix_sources
from sensorkit.llm.near_dedup import near_duplicates
from sensorkit.llm.pseudo_likelihood import score_texts, train_masked_model
from sensorkit.llm.tables import read_table
from sensorkit.llm.token_alignment import align_tokens
from sensorkit.llm.toxicity import score_toxicity, train_toxicity_model
from sensorkit.llm.warc import read_archives, write_archives


def _in_fold(column: str, folds: int, fold: int) -> Column:
    """Whether an id belongs to the fold kept out of training; null ids do not."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds == fold, F.lit(False))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, by weights 5, 2, 1."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "epochs", "extra_words")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the document kept for its text, ignoring white space."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_duplicates(docs).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document; a quarter of the ids is kept out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _in_fold("doc_id", 4, 2)
    model = train_language_model(docs.where(F.col("doc_id").isNotNull() & ~held_out))
    return identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "row.doc_id", "row.held_out", "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document; a fifth of the ids is kept out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = _in_fold("doc_id", 5, 0)
    model = train_toxicity_model(docs, labels.where(~held_out))
    return score_toxicity(docs.withColumn("held_out", held_out), model).select(
        "row.doc_id", "row.held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "worst_score", "worst_sentence")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the class of near-duplicates it belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "class_size", "kept")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item, literal or re-parameterised."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).select(
        "doc_id", "item_id", "windows", "item_windows", "changed")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the multi-line passages that occur earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Turns, learnt text and length of each formatted conversation, read back from it."""
    return formatted_digests(format_conversations(conversations))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's record after a round trip through WARC archives."""
    page = lambda name: F.expr(f"try_cast(substring({name}, 10) as long)")  # after "urn:page:"
    return read_archives(write_archives(read_table(spark, data_dir, "pages"))).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pseudo-likelihood of each document under a model trained on all of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_texts(docs, train_masked_model(docs))


def _tokenizer(folder: str | None, name: str) -> bytes:
    return read_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def aligned_document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document; ``tokenizers`` is the folder of their files."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    files = (_tokenizer(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(docs, *files).select(
        "row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.coalesce(F.sha2("groups", 256), F.lit("")).alias("groups_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's tokens and of the text decoded from them."""
    ranks = _tokenizer(tokenizers, "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents").select("doc_id", encoder(ranks)("text").alias("ids"))
    return docs.withColumn("decoded", decoder(ranks)("ids")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
