"""Jobs over a folder of tables (documents, labels, embeddings, pages), one per operator.

Each takes ``(spark, data_dir)`` and returns a DataFrame. The tokenizer jobs read vocabulary
files from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm import filter_audit, hard_negatives, language_id, line_dedup, mixing, packing, secret_scan, set_join, token_store, toxicity, vector_dedup, vector_search, warc
from ticketflow.llm.encoding import tokenizer_path
from ticketflow.llm.vectors import finite
from ticketflow.plans.storage import new_folder, write_parquet
from ticketflow.sources.tables import read_table


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.learn_from_labels(docs, read_table(spark, data_dir, "labels"))
    score = toxicity.scorer(model)(F.col("text"))
    scored = docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of word shingles and its class of similar documents."""
    return set_join.similar_classes(read_table(spark, data_dir, "documents"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to shard files and list them from there."""
    path = new_folder(spark, "token-shards")
    token_store.write_token_shards(read_table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return token_store.list_token_shards(spark, path)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in as few sequences of 2048 token ids as possible."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list their records from there."""
    path = new_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.list_archives(spark, path)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, a checksum of the pattern matches, and all spans."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secret_scan.scan(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with the sources' target weights takes from every document."""
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("mix_size"))
    mixed = mixing.mix_sources(write_parquet(sized, new_folder(spark, "document-sizes")))
    return mixed.select("doc_id", F.col("mix_size").alias("size"), "mix.source_size", "mix.target", "mix.taken")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that repeat an earlier line exactly or nearly."""
    return line_dedup.deduplicate_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings that nearly equal others of their label."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = language_id.held_out(F.col("doc_id"))
    found = language_id.detector(language_id.learn(docs.where(~held_out)))(F.col("text"))
    out = docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return out.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every embedding whose id is divisible by 50, in whole 256ths.

    Every seventh id takes the next label, so that some close neighbours have different ones.
    """
    vectors = read_table(spark, data_dir, "embeddings").where(finite(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = vectors.select("vec_id", label.alias("label"), whole.alias("embedding"))
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)
    return found.withColumns({c: F.col(c).cast("long") for c in ("positive_score", "negative_score")})


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, at every step of every order of applying them.

    A: under 50 words; B: under 65 % of the words are distinct; C: over 5 % capitals; D: holds a sign of
    markup or money; E: a copy of an earlier document.
    """
    rows = filter_audit.text_figures(read_table(spark, data_dir, "documents"))
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    fails = {
        "A": F.col("words") < 50,
        "B": 100 * F.col("distinct_words") < 65 * F.col("words"),
        "C": 100 * F.col("capitals") > 5 * F.col("characters"),
        "D": F.col("has_signs"),
        "E": F.col("copy"),
    }
    losses = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    return filter_audit.audit_filters(rows.join(labels, "doc_id", "left"), fails, F.col("source"), losses)
