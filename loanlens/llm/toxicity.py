"""Score toxicity with gradient-boosted trees over dense features and isotonic calibration.

The features are the match densities of a built-in and a learned lexicon, the proximity of matches
to second-person pronouns, and the rates of uppercase letters, punctuation and obfuscated words. The
learned lexicon holds the words and prefixes, in any language, that are far more frequent in toxic
documents than in others. Training features use out-of-fold lexicons to avoid target leakage.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    col,
    inline,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from loanlens.llm.common.samples import join_labelled_texts, sample_labels
from loanlens.llm.common.words import (
    Words,
    to_list_array,
    to_byte_buffer,
    apply_text_udf,
    mix64,
    counts_to_offsets,
    split_normalized_words,
)
from loanlens.llm.learning.boosting import CalibratedTrees, fit_calibrated
from loanlens.sources.storage import checkpoint

# Common insults and profanity in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch clown creep cretin disgusting dumb dumbass fool freak fuck fucking garbage
    idiot idiots imbecile jerk loser losers moron morons pathetic scum shit stupid trash ugly
    useless vermin worthless
    arschloch dummkopf schlampe trottel abruti connard crétin imbécile salaud salope
    cabrón estúpido gilipollas idiota imbécil mierda
""".split()
# Second-person forms in the same languages.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself u ur du dich dir dein deine euch tu toi ton vous votre tú usted eres
""".split()
FEATURES = (
    "insult_density",
    "disguised_insult_density",
    "lexicon_density",
    "strong_lexicon_density",
    "mean_lexicon_weight",
    "strong_lexicon_words",
    "densest_window",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "n_words",
)

_NUM_FOLDS = 5
_STEM_BYTES = (4, 5, 6, 7)
# Minimum toxic-to-clean frequency ratios for a term to enter the lexicon and to count as strong.
_LISTED_RATIO, _STRONG_RATIO = 8, 30
# A term must also appear in this fraction of the toxic examples, and in at least two.
_MIN_SUPPORT = 0.01
_MAX_TERM_FREQUENCY = 4
# Window sizes, in words, for pronoun proximity, peak hit density and deduplicating learned words.
_NEAR_WORDS = 4
_WINDOW_WORDS = 50
_REPEAT_WORDS = 200

# Leetspeak digits and symbols, and the letters they decode to.
_LEET_CHARS = b"01345@$"
_LEET_DECODE_TABLE = np.frombuffer(bytes.maketrans(_LEET_CHARS, b"oieasas"), np.uint8)
_IS_OBFUSCATED_WORD_BYTE = np.array(
    [b > 127 or chr(b).isalnum() or b in b"@$*" for b in range(256)]
)
_IS_OBFUSCATION_CHAR = np.array([byte in _LEET_CHARS + b"*" for byte in range(256)])
_IS_LETTER = np.array([byte < 128 and chr(byte).isalpha() for byte in range(256)])
_IS_UPPERCASE = np.array([byte < 128 and chr(byte).isupper() for byte in range(256)])
_IS_PUNCTUATION = np.array(
    [32 < byte < 127 and not chr(byte).isalnum() for byte in range(256)]
)


@dataclass(frozen=True)
class Lexicon:
    """Distinct hashed terms, each weighted by its log toxic-to-clean frequency ratio.

    The built-in insults always count as strong terms.
    """

    terms: np.ndarray
    weights: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return a feature matrix with one row of ``FEATURES`` per text."""
        words = split_normalized_words(texts)
        hashes = words.hashes()
        text_indices = words.owners()
        n_words = np.maximum(words.counts, 1)
        terms, vocab_indices = _extract_terms(words, hashes)
        term_indices = (
            pd.Index(self.terms).get_indexer(terms.ravel()).reshape(terms.shape)
        )
        weight = np.append(self.weights, 0)[term_indices].max(axis=0)[vocab_indices]
        # Deduplicate matches per window so the lexicon's few harmless words cannot accumulate.
        matches = np.flatnonzero(weight)
        window_starts = (
            matches - (matches - words.offsets[text_indices[matches]]) % _REPEAT_WORDS
        )
        weight[
            matches[
                pd.Index(
                    window_starts * len(hashes) + vocab_indices[matches]
                ).duplicated()
            ]
        ] = 0
        is_insult, is_pronoun = (
            _is_in_word_list(hashes, word_list)
            for word_list in (INSULTS, SECOND_PERSON_PRONOUNS)
        )
        weight = np.maximum(weight, is_insult * np.log(_STRONG_RATIO))
        is_strong = weight >= np.log(_STRONG_RATIO)
        hits = np.flatnonzero(is_strong)
        is_near_pronoun = (
            _count_in_window(
                is_pronoun, hits, -_NEAR_WORDS, _NEAR_WORDS, words, text_indices
            )
            > 0
        )
        max_window_hits = np.zeros(len(texts))
        window_hits = _count_in_window(
            is_strong, hits, 0, _WINDOW_WORDS - 1, words, text_indices
        )
        np.maximum.at(max_window_hits, text_indices[hits], window_hits)
        n_obfuscated_insults, n_obfuscated_words = _count_obfuscated_words(texts)

        def mean_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, values, len(texts)) / n_words

        columns = [
            mean_per_text(is_insult),
            n_obfuscated_insults / n_words,
            mean_per_text(weight > 0),
            mean_per_text(is_strong),
            mean_per_text(weight),
            words.totals(is_strong),
            max_window_hits,
            mean_per_text(is_pronoun),
            np.bincount(text_indices[hits], is_near_pronoun, len(texts)) / n_words,
            *_byte_rates(texts),
            n_obfuscated_words / n_words,
            words.counts,
        ]
        return np.stack(columns, axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier made up of a learned lexicon and calibrated trees."""

    lexicon: Lexicon
    trees: CalibratedTrees

    def score(self, texts: pa.Array) -> dict:
        return {"score": self.trees.probabilities(self.lexicon.features(texts))}


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8000
) -> ToxicityModel:
    """Train on the full texts of at most ``max_examples`` rows of ``doc_id`` and ``toxic``.

    Every term with enough support in the sample is considered for the lexicon. Null labels are
    ignored, and a document with conflicting labels is treated as toxic. If there are no labels,
    every text scores 0.
    """
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    examples = join_labelled_texts(docs, sample_labels(labels, max_examples))
    # Assign folds by text hash so that duplicate texts cannot leak labels across folds.
    examples = checkpoint(
        examples.withColumn("fold", pmod(xxhash64("text"), lit(_NUM_FOLDS)))
    )
    full_lexicon, *out_of_fold_lexicons = _fit_lexicons(examples)

    def extract_features(texts: pa.Array, folds: pa.Array) -> dict:
        features = np.empty((len(texts), len(FEATURES)))
        folds = folds.to_numpy()
        for fold in np.unique(folds):
            features[folds == fold] = out_of_fold_lexicons[fold].features(
                texts.filter(folds == fold)
            )
        return {
            "row": to_list_array(features.ravel(), np.full(len(texts), len(FEATURES)))
        }

    features_col = apply_text_udf(extract_features, "row array<double>", "fold")[
        "row"
    ].alias("row")
    table = (
        examples.select("doc_id", "label", "fold", features_col)
        .toArrow()
        .sort_by("doc_id")
    )
    features = pc.list_flatten(table["row"]).to_numpy().reshape(-1, len(FEATURES))
    # Constrain the score to be monotonic in every feature, which limits overfitting on small samples.
    labels = table["label"].to_numpy()
    folds = table["fold"].to_numpy()
    trees = fit_calibrated(features, labels, folds, rising=True)
    return ToxicityModel(full_lexicon, trees)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``).

    Each row is scored independently. Texts are never truncated, and a null text is treated as
    empty. Empty input produces empty output, and all other columns are ignored.
    """
    scored = docs.select(
        "doc_id", apply_text_udf(model.score, "score double")["score"].alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _fit_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Return a lexicon fitted on all examples, followed by one with each fold held out."""
    fields = "terms array<long>, uses array<long>"
    doc_terms = examples.select(
        "label", "fold", apply_text_udf(_term_frequencies, fields).alias("used")
    )
    doc_terms = checkpoint(doc_terms.select("label", "fold", "used.*"))
    doc_total = aggregate("uses", lit(0).cast("long"), lambda acc, x: acc + x)
    totals = doc_terms.agg(
        F.sum("label"), F.sum(doc_total * col("label")), F.sum(doc_total)
    ).first()
    n_toxic_examples, n_toxic_terms, n_terms = (total or 0 for total in totals)
    toxic_share = (n_toxic_terms + 1) / (n_terms + 2)
    min_support = max(_MIN_SUPPORT * n_toxic_examples, 2)
    term_counts = doc_terms.select("label", "fold", inline(arrays_zip("terms", "uses")))
    label, freq = col("label"), col("uses")
    split_filters = [lit(True), *(col("fold") != fold for fold in range(_NUM_FOLDS))]
    weights = []
    for in_split in split_filters:
        toxic_freq, clean_freq, toxic_doc_freq = (
            F.sum(when(in_split, x).otherwise(0))
            for x in (freq * label, freq * (1 - label), label)
        )
        ratio = (toxic_freq / toxic_share + 2) / (clean_freq / (1 - toxic_share) + 2)
        in_lexicon = (toxic_doc_freq >= min_support) & (ratio >= _LISTED_RATIO)
        weights.append(when(in_lexicon, log(ratio)).otherwise(0))
    terms = term_counts.groupBy("terms").agg(array(*weights).alias("weights"))
    terms = terms.where(array_max("weights") > 0).toArrow().sort_by("terms")
    hashes = terms["terms"].to_numpy().view(np.uint64)
    weights_by_split = (
        pc.list_flatten(terms["weights"]).to_numpy().reshape(-1, len(split_filters)).T
    )
    return [Lexicon(hashes[w > 0], w[w > 0]) for w in weights_by_split]


def _extract_terms(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and prefix hashes of the vocabulary, and each word's index into it.

    A word shorter than a prefix length uses its full-word hash for that prefix.
    """
    vocab_indices, word_hashes, start, end = words.spellings(hashes)
    stems = [
        np.where(end - start >= n, mix64(words.read(start, n)), word_hashes)
        for n in _STEM_BYTES
    ]
    return np.stack([word_hashes, *stems]), vocab_indices


def _term_frequencies(texts: pa.Array) -> dict:
    """Return each text's distinct terms and their counts, capped at ``_MAX_TERM_FREQUENCY``."""
    words = split_normalized_words(texts)
    terms, vocab_indices = _extract_terms(words, words.hashes())
    distinct_terms, frequencies = [], []
    for start, end in zip(words.offsets, words.offsets[1:]):
        text_terms = terms[:, vocab_indices[start:end]]
        text_terms, counts = np.unique(
            np.append(text_terms[0], text_terms[1:][text_terms[1:] != text_terms[0]]),
            return_counts=True,
        )
        distinct_terms.append(text_terms)
        frequencies.append(np.minimum(counts, _MAX_TERM_FREQUENCY))
    sizes = np.array([len(text_terms) for text_terms in distinct_terms])
    return {
        "terms": to_list_array(np.concatenate(distinct_terms), sizes),
        "uses": to_list_array(np.concatenate(frequencies), sizes),
    }


def _is_in_word_list(hashes: np.ndarray, word_list: list[str]) -> np.ndarray:
    return pd.Index(Words.of(pa.array(word_list)).hashes()).get_indexer(hashes) >= 0


def _count_in_window(
    mask: np.ndarray,
    positions: np.ndarray,
    low: int,
    high: int,
    words: Words,
    text_indices: np.ndarray,
) -> np.ndarray:
    """Count words set in ``mask`` at offsets ``[low, high]`` from each position, within its text."""
    prefix_sums = counts_to_offsets(mask)
    start = np.maximum(positions + low, words.offsets[text_indices[positions]])
    return (
        prefix_sums[
            np.minimum(positions + high + 1, words.offsets[text_indices[positions] + 1])
        ]
        - prefix_sums[start]
    )


def _byte_rates(texts: pa.Array) -> list[np.ndarray]:
    """Return the uppercase rate per ASCII letter, and punctuation and ``!`` rates per byte."""
    data, offsets = to_byte_buffer(texts)
    uppercase, letters, punctuation, exclamations = (
        np.add.reduceat(
            table.take(data[:-8]).view(np.uint8), offsets[:-1], dtype=np.uint32
        )
        for table in (
            _IS_UPPERCASE,
            _IS_LETTER,
            _IS_PUNCTUATION,
            np.arange(256) == ord("!"),
        )
    )
    return [
        uppercase / np.maximum(letters, 1),
        punctuation / np.diff(offsets),
        exclamations / np.diff(offsets),
    ]


def _count_obfuscated_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text counts of obfuscated insults (e.g. ``1d10t``) and of all obfuscated words."""
    words = Words.of(pc.ascii_lower(texts), _IS_OBFUSCATED_WORD_BYTE)
    positions = np.flatnonzero(_IS_OBFUSCATION_CHAR.take(words.data))
    positions = positions[_IS_LETTER[words.data[positions + 1]]]
    word_indices = np.unique(np.searchsorted(words.start, positions, side="right") - 1)
    spans = (
        words.start[word_indices],
        words.end[word_indices],
        np.searchsorted(word_indices, words.offsets),
    )
    decoded = Words(_LEET_DECODE_TABLE.take(words.data), *spans)
    return decoded.totals(_is_in_word_list(decoded.hashes(), INSULTS)), decoded.counts
