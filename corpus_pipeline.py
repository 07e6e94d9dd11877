"""Five-stage pipeline that turns raw documents into a training mix.

Each stage reads the previous stage's output. All but the last preserve the input schema, and each
result is staged as Parquet in the shared scratch space before the next stage starts. No stage
truncates text, empty input gives empty output, and extra columns pass through regardless of their
names; only ``position`` is overwritten, by the last stage.
"""

from pyspark.sql import DataFrame, SparkSession

from loanlens.llm import (
    decontamination,
    exact_duplicates,
    language,
    mixing,
    near_duplicates,
)
from loanlens.llm.jobs import read_corpus_table, schedule_default_mix
from loanlens.sources.storage import stage_as_parquet


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are at least half written in one of the languages found in ``lang``.

    Texts that are null, empty or contain no letters are dropped. If no document has a ``lang``,
    all other rows are kept and a warning is logged. Duplicate rows are preserved.
    """
    return language.drop_unidentified(docs, language.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null is treated as empty text."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of documents sharing 80% of their five-word shingles.

    Rows with no words or no id are not clustered and are always kept. Duplicate rows are kept or
    dropped together.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table.

    Rows with no words or no id are kept, as are all rows if the benchmark is empty. Duplicate rows
    are kept or dropped together.
    """
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row each time a document is sampled, with its ``position``.

    A null source is treated as a regular source. Rows with no words or no id are excluded. Each
    occurrence of a duplicate row is sampled separately, and ties are broken by id.
    """
    return mixing.apply_mix_schedule(docs, schedule_default_mix(docs))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
