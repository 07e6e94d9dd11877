"""Jobs that apply the corpus operators to a folder of Parquet tables.

* ``documents``: ``doc_id``, ``text``, ``lang`` and ``source``
* ``labels``: ``doc_id``, and ``quality`` and ``toxic`` as 0 or 1, for a subset of the documents
* ``benchmark``: ``item_id`` and ``text`` of the evaluation items that must not be trained on
* ``pages``: ``page_id`` and ``url``
* ``page_labels`` (optional): ``page_id`` and ``blocked``, for a subset of the pages
* ``conversations``: ``conv_id``, ``turn``, ``role`` and ``text``

One fold of the documents, marked ``held_out``, is excluded from training so that the classifiers
can be evaluated on unseen data.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from loanlens.llm import (
    chat,
    decontamination,
    exact_duplicates,
    importance,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality,
    repair,
    token_files,
    toxicity,
    url_filter,
)
from loanlens.llm.common.samples import draw, in_fold
from loanlens.sources.frames import create_local_df
from loanlens.sources.storage import checkpoint, exists, resolve_output_folder

# Mixing weights, assigned round-robin to the sources in code point order.
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

# Default tokenizer file, resolved against the TOKENIZER_DIR environment variable.
TOKENIZER = "byte_bpe_50k.json"

# (host, path, verdict) rules that take precedence over mined rules.
EXPLICIT_URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Host keywords that indicate adult content, gambling, drug sales, spam or tracking.
BLOCKED_HOST_KEYWORDS = """
    adult porn xxx bets betting casino poker pharmacy pills viagra spam ads adserver tracker
""".split()


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from the ``source`` folder."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_corpus_table(spark, source, "documents")
    is_held_out = in_fold(1, 3)
    labels = read_corpus_table(spark, source, "labels").where(~is_held_out)
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's allocation and position in a mix sized at 150% of the corpus."""
    return schedule_default_mix(read_corpus_table(spark, source, "documents"))


def schedule_default_mix(docs: DataFrame) -> DataFrame:
    """Build the mixing schedule with this module's default weights, budget and epoch limit."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.schedule_mix(docs, weights, BUDGET_RATIO, MAX_EPOCHS)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag the documents that contain at least half of a benchmark item, in any order."""
    docs = read_corpus_table(spark, source, "documents")
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, source, "benchmark")
    )
    return decontamination.flag_contaminated(docs, leaks)


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page by explicit rule, falling back to rules mined from ``page_labels``.

    If that table is missing, pages blocked by an explicit rule or with a blocked keyword in their
    host are the positive examples, and all other pages are the negative ones.
    """
    matched, labelled = _load_matched_and_labelled_pages(spark, source)
    return url_filter.assign_url_verdicts(
        matched, url_filter.mine_block_rules(labelled)
    )


def url_rule_accuracy(
    spark: SparkSession, source: str, held_out_fraction: float = 0.25
) -> DataFrame:
    """Compute the precision and recall of mined URL rules on held-out labelled URLs."""
    _, labelled = _load_matched_and_labelled_pages(spark, source)
    is_held_out = draw("url") < held_out_fraction
    mined_rules = url_filter.mine_block_rules(labelled.where(~is_held_out))
    return url_filter.evaluate_rules(labelled.where(is_held_out), mined_rules)


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return the license families that each document mentions, and the matching paragraphs."""
    docs = read_corpus_table(spark, source, "documents")
    return licenses.scan_licenses(docs, licenses.fit_license_model(docs))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_corpus_table(spark, source, "documents")
    is_held_out = in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share 80% of their 4-word shingles."""
    docs = read_corpus_table(spark, source, "documents")
    return near_duplicates.find_near_duplicates(
        docs, near_duplicates.SimilarityConfig(shingle_words=4)
    )


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents with identical text and identify the one to keep in each group."""
    return exact_duplicates.find_exact_duplicates(
        read_corpus_table(spark, source, "documents")
    )


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Format conversations as training text, with a loss mask that selects the assistant turns."""
    return chat.format_conversations(read_corpus_table(spark, source, "conversations"))


def quality_grades(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's expected grade and whether it is likely to be at least grade 1.

    The labels map to three grades: 0 for low quality, 1 for good quality but toxic, and 2 for good
    quality and non-toxic.
    """
    docs = read_corpus_table(spark, source, "documents")
    is_held_out = in_fold(1, 3)
    labels = read_corpus_table(spark, source, "labels").where(~is_held_out)
    grade = col("quality") * when(col("toxic") == 1, 1).otherwise(2)
    model = quality.fit_quality_model(
        docs, labels.select("doc_id", grade.alias("grade"))
    )
    graded = quality.grade_quality(docs, model, min_grade=1)
    return graded.select("doc_id", is_held_out.alias("held_out"), *graded.columns[1:])


def token_file_index(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's location, length and checksum."""
    files = token_files.write_token_files(
        read_corpus_table(spark, source, "documents"),
        resolve_output_folder(spark, output, "token-files"),
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER),
    )
    return files.checksums()


def importance_sample(spark: SparkSession, source: str) -> DataFrame:
    """Sample a quarter of the documents, favouring those that resemble the benchmark."""
    docs = read_corpus_table(spark, source, "documents")
    weights = importance.fit_importance_weights(
        docs, read_corpus_table(spark, source, "benchmark")
    )
    return importance.resample(docs, weights)


def repaired_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Return the conversations with invalid turns removed and roles in a valid order."""
    return repair.repair_conversations(
        read_corpus_table(spark, source, "conversations")
    )


def _load_matched_and_labelled_pages(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    rules = create_local_df(
        spark, EXPLICIT_URL_RULES, "host string, path string, verdict string"
    )
    pages = read_corpus_table(spark, source, "pages")
    matched = checkpoint(url_filter.apply_explicit_rules(pages, rules))
    if exists(spark, f"{source.rstrip('/')}/page_labels.parquet"):
        labels = read_corpus_table(spark, source, "page_labels").select(
            "page_id", "blocked"
        )
        return matched, matched.join(labels, "page_id").select("url", "blocked")
    return matched, url_filter.label_by_keywords(matched, BLOCKED_HOST_KEYWORDS)
