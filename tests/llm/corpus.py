"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo ra re ri ro sa se si so ta te ti to".split()
FUNCTION_WORDS = "the of and to in a is that".split()
# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_NAMES = (
    "key _key salt node place score predicted fingerprint component_id kept size rows position positions data weight "
    "copies block part digest first content overlap lang_pred key_0 n_chars"
).split()


def generate_text(
    seed: Hashable, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    """Generate pseudo-words mixed with common function words. The output is deterministic for a given seed."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        is_function_word = rng.random() < 0.3 and syllables is SYLLABLES
        return (
            rng.choice(FUNCTION_WORDS)
            if is_function_word
            else "".join(rng.choices(syllables, k=3))
        )

    return " ".join(generate_word() for _ in range(num_words))


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text, source, lang) DataFrame plus the `CLASHING_NAMES` columns. Omitted fields are null."""
    docs_df = table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        source=pa.string(),
        lang=pa.string(),
    )
    return with_clashing_columns(docs_df)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("the caller's own")))


def make_edge_case_documents() -> list[tuple]:
    """Build rows with null, empty, blank, tiny, non-ASCII and very long text, duplicate rows and IDs, and null IDs."""
    duplicate_row = (9005, generate_text("repeated", 80))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n"),
        (9003, "Ünï"),
        (9004, "漢字かな 😀 é ΣΑΣ x\x1cy \0"),
        duplicate_row,
        duplicate_row,
        (9005, generate_text("same id", 80)),
        (None, generate_text("no id", 80)),
        (None, None),
        (-1, generate_text("long", 40_000)),
    ]


def compute_component_minimums(values: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum non-null value in each node's connected component. `edges` holds index pairs into `values`."""
    components = [{node} for node in range(len(values))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [
        min(
            (values[node] for node in component if values[node] is not None),
            default=None,
        )
        for component in components
    ]
