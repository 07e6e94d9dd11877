"""Word-level language identification with a linear-chain conditional random field (CRF).

Labels are only available per document, so the CRF is trained on synthetic code-switched sequences
built from short runs of words. A text is assigned the language with the highest mean marginal
probability over its words.
"""

import logging
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    explode,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
)

from loanlens.llm.common.samples import join_labelled_texts, sample_labels
from loanlens.llm.common.words import (
    LETTERS,
    Words,
    to_list_array,
    apply_text_udf,
    ranges,
)
from loanlens.llm.learning.crf import LinearChainCRF, fit_crf
from loanlens.sources.storage import checkpoint

log = logging.getLogger(__name__)

UNDETERMINED = "und"

# Target amount of training text per task. A shard may exceed it because documents are never split.
SHARD_BYTES = 1 << 20

# The few letters in the Latin-1 symbol range are not treated as word characters.
_WORD_LETTER = r"[\p{L}&&[^\x80-\xBF]]"

_MEAN_RUN_WORDS = 12
_RUNS_PER_SEQUENCE = 8
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, "
    "spans array<struct<lang: string, first_word: int, n_words: int>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF and its languages, in label index order."""

    languages: tuple[str, ...]
    chain: LinearChainCRF | None

    def label(self, texts: pa.Array) -> dict:
        """Predict ``lang_pred``, ``score`` and ``spans`` for each text."""
        names = pa.array([*self.languages, UNDETERMINED], pa.string())
        has_letter = pc.match_substring_regex(texts, r"\pL")
        words = _split_words(pc.if_else(has_letter, texts, ""))
        if self.chain is None:
            words, marginals = _split_words(pa.repeat("", len(texts))), np.empty((1, 0))
        else:
            marginals = self.chain.marginals(words)
        mean_probs = np.array([words.totals(row) for row in marginals]) / np.maximum(
            words.counts, 1
        )
        best_label = np.where(
            has_letter.to_numpy(zero_copy_only=False), mean_probs.argmax(axis=0), -1
        )
        labels = marginals.argmax(axis=0)
        text_idx = words.owners()
        span_starts = np.flatnonzero(
            np.diff(labels, prepend=-1) | np.diff(text_idx, prepend=-1)
        )
        spans = pa.StructArray.from_arrays(
            [
                names.take(labels[span_starts]),
                span_starts - words.offsets[text_idx[span_starts]],
                np.diff(span_starts, append=len(labels)),
            ],
            ["lang", "first_word", "n_words"],
        )
        return {
            "lang_pred": names.take(best_label % len(names)),
            "score": np.minimum(mean_probs.max(axis=0), 1),
            "spans": to_list_array(
                spans, np.bincount(text_idx[span_starts], minlength=len(texts))
            ),
        }


def fit_language_model(
    docs: DataFrame, max_examples: int = 1600, seed: int = 0
) -> LanguageModel:
    """Train on ``lang`` and the full ``text`` of at most ``max_examples`` documents.

    The limit is split evenly across languages, and more than 256 languages is an error. The texts
    are partitioned into shards that each contain every language. Executors fit one CRF per shard,
    and the parameters are averaged (Mann et al., 2009). Rows with a null value or without any
    letters are ignored.
    """
    labels = docs.select("doc_id", col("lang").alias("label"))
    examples = join_labelled_texts(
        docs, sample_labels(labels, max_examples, balanced=True)
    )
    examples = examples.withColumn("text", make_valid_utf8("text"))
    examples = checkpoint(examples.where(col("text").rlike(_WORD_LETTER)))
    languages = sorted(
        label for (label,) in examples.select("label").distinct().collect()
    )
    if not languages:
        return LanguageModel((), None)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        words = _split_words(shard["text"].combine_chunks())
        word_labels = pc.index_in(shard["label"], pa.array(languages)).to_numpy()[
            words.owners()
        ]
        order, is_first = _shuffle_word_runs(words, np.random.default_rng(seed))
        shuffled = replace(words, start=words.start[order], end=words.end[order])
        params = fit_crf(
            shuffled, is_first, word_labels[order], len(languages)
        ).parameters
        return pa.table({"place": np.flatnonzero(params), "value": params[params != 0]})

    shards, n_shards = _shard_examples(examples, max(SHARD_BYTES // len(languages), 1))
    shard_params = shards.groupBy("shard").applyInArrow(
        fit_shard, "place long, value float"
    )
    sums = shard_params.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    parameters = LinearChainCRF.no_parameters(len(languages))
    parameters.flat[sums["place"].to_numpy()] = sums["value"].to_numpy() / n_shards
    return LanguageModel(tuple(languages), LinearChainCRF(parameters))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for every row.

    ``score`` is the expected fraction of words in ``lang_pred``; ties go to the first language in
    code point order. ``spans`` are runs of words in the same language, with zero-based word indices.
    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    had no training data. Texts are never truncated, and each row is classified independently.
    Empty input gives empty output, and other columns are ignored, regardless of their names.
    """
    return docs.select("doc_id", _predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows, with all columns, whose predicted language scores at least ``min_score``.

    A model with no training data cannot reject any language. In that case only texts that are null
    or have no letters are dropped, and a warning is logged.
    """
    if not model.languages:
        log.warning("no language was learned, so every text with a letter is kept")
        return docs.where(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(model)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(model: LanguageModel) -> Column:
    return apply_text_udf(model.label, _PREDICTION_SCHEMA)


def _split_words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), LETTERS)


def _shard_examples(examples: DataFrame, chunk_bytes: int) -> tuple[DataFrame, int]:
    """Return the examples partitioned by ``shard``, and the number of shards.

    Each language is split into chunks of whole documents (the ``hand`` column), and every shard
    gets one chunk per language. Languages with fewer chunks than shards reuse them round-robin.
    """
    label_window = Window.partitionBy("label")
    size = octet_length("text")
    byte_offset = F.sum(size).over(label_window.orderBy("doc_id")) - size
    chunks = examples.withColumn("hand", floor(byte_offset / chunk_bytes))
    chunks = chunks.withColumn(
        "hand", dense_rank().over(label_window.orderBy("hand")) - 1
    )
    n_shards = chunks.agg(F.max("hand")).first()[0] + 1
    shard_ids = sequence("hand", lit(n_shards - 1), "n_hands")
    with_counts = chunks.withColumn("n_hands", F.max("hand").over(label_window) + 1)
    return (
        with_counts.withColumn("shard", explode(shard_ids)).repartitionById(
            n_shards, "shard"
        ),
        n_shards,
    )


def _shuffle_word_runs(
    words: Words, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Shuffle short runs of words. Return the new word order and a mask of sequence starts."""
    is_run_start = rng.random(len(words.start)) < 1 / _MEAN_RUN_WORDS
    is_run_start[words.offsets[:-1][words.counts > 0]] = True
    starts = np.flatnonzero(is_run_start)
    order = rng.permutation(len(starts))
    lengths = np.diff(starts, append=len(is_run_start))[order]
    is_first = np.zeros(len(is_run_start), bool)
    is_first[(np.cumsum(lengths) - lengths)[::_RUNS_PER_SEQUENCE]] = True
    return ranges(starts[order], lengths), is_first
