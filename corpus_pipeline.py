"""Pipeline from raw documents to training tokens: toxicity filter, near-deduplication, decontamination and mixing.

Every stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All but the last
return the columns of `docs`. `data_dir` contains the tables `documents`, `labels` and `benchmark`.
"""

from pyspark.sql import DataFrame, SparkSession

from meterlake.llm import decontamination, mixing, simhash, toxicity
from meterlake.llm.arrays import small_batches
from meterlake.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE
from meterlake.llm.token_store import TokenStore, stored_order, resolve_tokenizer_path
from meterlake.sources.scratch import (
    materialize,
    release_shuffles,
    scratch_path,
    scratch_scope,
)
from meterlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in `data_dir` and drop the documents it flags.

    The result is materialized inside `small_batches`; lazy scoring would send large batches to the Python workers.
    """
    labelled_docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    with small_batches(spark):
        return materialize(
            toxicity.drop_toxic(
                docs, toxicity.fit_toxicity_model(labelled_docs, labels)
            ),
            "not-toxic",
        )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove the documents that quote or paraphrase a benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled zero to three times according to the curriculum."""
    return mixing.apply_mix_plan(docs, mixing.plan_rotating_mix(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token store, preserving the storage order of `docs`, and return one row per document written.

    Without `output`, the store is written to scratch space and lasts only for the lifetime of the application.
    """
    store = TokenStore(spark, output or scratch_path(spark, "tokens"))
    return store.write(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID, order=stored_order()
    ).documents()


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`, writing the token store to `output` if given."""
    docs = read_table(spark, data_dir, "documents")
    *intermediate_stages, (_, last_stage) = STAGES
    for name, stage in intermediate_stages:
        path = scratch_path(spark, name)
        with scratch_scope():
            docs = stage(spark, docs, data_dir)
            docs.write.parquet(path)
        docs = spark.read.schema(docs.schema).parquet(path)
        release_shuffles(spark)
    return last_stage(spark, docs, data_dir, output)
