"""Named queries that run the corpus operators on a data directory with their production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import (
    chat,
    decontamination,
    embedding_dedup,
    html_extraction,
    language_id,
    mixing,
    simhash,
    suffix_dedup,
    toxicity,
)
from meterlake.llm.sampling import assign_fold
from meterlake.llm.token_store import TokenStore, resolve_tokenizer_path
from meterlake.sources.scratch import scratch_path
from meterlake.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at a cosine similarity threshold of 0.93, and its near-duplicate cluster."""
    return embedding_dedup.cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with one of four folds held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = assign_fold(4).eqNullSafe(2)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_model(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop conversations duplicated within a longer one, and render the rest as ChatML with their training spans."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes; return per-document removal counts and a digest of the rest."""
    return suffix_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    return html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return simhash.cluster_by_simhash(read_table(spark, data_dir, "documents"))


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, and read back each document's location, length and checksum."""
    store = TokenStore(spark, scratch_path(spark, "tokens"))
    return store.write(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER_FILE),
        EOS_TOKEN_ID,
    ).documents()


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the training curriculum."""
    plan = mixing.plan_rotating_mix(read_table(spark, data_dir, "documents"))
    return plan.withColumn(
        "row", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))
    ).select(
        F.col("key.doc_id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        "source",
        F.array_min("positions").alias("first_position"),
        F.array_min("starts").alias("first_start"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document quotes or paraphrases a benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.contamination_report(docs, leaks)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, using dictionaries fitted with one of five folds held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = assign_fold(5).eqNullSafe(0)
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )
