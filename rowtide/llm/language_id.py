"""Language identification with averaged hashed subword embeddings and a linear softmax (Joulin et al., 2016).

The model is trained with stochastic gradient descent on a bounded sample, then applied to full texts. Scores are
calibrated by length on held-out rows, so a single threshold rejects low-confidence predictions at any text length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import CharNormalizer, iter_text_chunks
from rowtide.llm.corpus import document_key_columns, sanitized_text
from rowtide.operators.joins import join_lookup
from rowtide.scratch import materialize

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_SUBWORD_MULTIPLIER = np.uint32(0x9E3779B1)
# Window width ranges, in characters, for training and calibration. Short windows are the most useful for training.
_TRAINING_WIDTHS = (8, 128)
_CALIBRATION_WIDTHS = (4, 1024)
_CALIBRATION_WINDOWS = 3000


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters."""

    # Maximum labelled rows collected to the driver, split evenly across languages where they have enough rows.
    max_examples: int = 8000
    # Caps the size of each row. Longer texts are split into this many equal parts, with one random window from each.
    windows_per_example: int = 8
    bucket_bits: int = 17
    dimensions: int = 16
    steps_per_language: int = 2500
    learning_rate: float = 0.5
    seed: int = 0


class LanguageModel(NamedTuple):
    """A trained language classifier. Row 0 of ``embeddings`` is an all-zero padding row meaning "no subword".

    The logits of a text with n subwords are multiplied by ``sharpness * n / (n + half_evidence)``.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 1.0

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Return the calibrated probability of each language, given each text's logits and subword count."""
        return _softmax(
            logits
            * (self.sharpness * subword_counts / (subword_counts + self.half_evidence))[
                :, None
            ]
        )


def train_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and a ``text`` containing a letter. Training is deterministic."""
    sample = _sample_examples(labelled_df, config)
    languages = sorted(set(sample["lang"]))
    rng = np.random.default_rng(config.seed)
    normalizer = CharNormalizer(digits=False)
    examples = [
        (
            _hash_subwords(normalizer.fold([text])[0], config.bucket_bits),
            languages.index(language),
        )
        for text, language in zip(sample["text"], sample["lang"], strict=True)
    ]
    # Hold out every fifth example per language for calibration, so a language with one example is still trained on.
    train_examples, holdout_examples = [], []
    for label in range(len(languages)):
        for i, example in enumerate(
            (example for example in examples if example[1] == label), 1
        ):
            (train_examples if i % 5 else holdout_examples).append(example)
    model = _fit_sgd(languages, train_examples, config, rng)
    return _calibrate(model, holdout_examples, rng) if holdout_examples else model


def identify_languages(
    docs: DataFrame, model: LanguageModel, max_error: float = 0.1
) -> DataFrame:
    """Predict the language of each full text, returning ``doc_id`` and the prediction for every row of ``docs``.

    ``score`` is the calibrated probability of ``lang_pred``, and ``accepted`` is true if the error probability is at
    most ``max_error``. Ties are broken alphabetically. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if the model was trained on no data.
    """
    # Averaging commutes with the linear layer, so precompute the logits of each subword once.
    subword_logits = docs.sparkSession.sparkContext.broadcast(
        (model.embeddings @ model.weights).T.copy()
    )
    bucket_bits = (len(model.embeddings) - 1).bit_length()
    calibrator = model._replace(embeddings=None)
    labels = np.array([UNDETERMINED, *model.languages])

    def predict(texts: Sequence[str], normalizer: CharNormalizer) -> pa.StructArray:
        chars, offsets = normalizer.fold(texts)
        buckets = _hash_subwords(chars, bucket_bits).astype(np.intp)
        starts = offsets[:-1]
        counts = np.add.reduceat(buckets != 0, starts, axis=1, dtype=np.int32).sum(
            axis=0
        )
        probs = np.zeros((len(texts), len(labels)))
        if calibrator.languages:
            sums = [
                np.add.reduceat(row.take(buckets), starts, axis=1).sum(axis=0)
                for row in subword_logits.value
            ]
            logits = np.stack(sums, axis=1) / np.maximum(counts, 1)[:, None]
            probs[:, 1:] = (
                calibrator.probabilities(logits, counts) * (counts > 0)[:, None]
            )
        return pa.StructArray.from_arrays(
            [labels[probs.argmax(axis=1)], probs.max(axis=1)], ["lang_pred", "score"]
        )

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalizer = CharNormalizer(digits=False)
        for texts in batches:
            yield pa.concat_arrays(
                [predict(chunk, normalizer) for _, chunk in iter_text_chunks(texts)]
            )

    predictions_df = docs.select(
        "doc_id", classify(sanitized_text()).alias("guess")
    ).select("doc_id", "guess.*")
    return predictions_df.withColumn("accepted", F.col("score") >= 1 - max_error)


def _sample_examples(
    labelled_df: DataFrame, config: TrainingConfig
) -> dict[str, list[str]]:
    """Sample up to ``max_examples`` rows by hash, and collect their ``lang`` and concatenated ``text`` windows."""
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(
        F.xxhash64(F.lit(config.seed), *document_key_columns(), "lang").alias("lot"),
        F.expr("make_valid_utf8(string(lang)) AS lang"),
        sanitized_text(),
    )
    keys_df = materialize(
        valid_df.select("lot", F.xxhash64("lang").alias("language")).distinct()
    )
    # Estimate each row's rank within its language from its hash, to avoid sorting each language.
    approx_rank = F.shiftrightunsigned("lot", 1).cast("double") * F.col("count")
    keys_with_counts_df = join_lookup(
        keys_df, keys_df.groupBy("language").count(), ["language"]
    )
    sampled_keys_df = (
        keys_with_counts_df.orderBy(approx_rank, "lot")
        .limit(config.max_examples)
        .select("lot")
    )

    width = F.lit(max(_TRAINING_WIDTHS))
    num_windows = config.windows_per_example
    stride = F.greatest(width, F.floor(F.length("text") / num_windows).cast("int"))
    start = F.pmod("lot", stride - width + 1).cast("int") + 1
    excerpt = F.concat(
        *(F.substr("text", start + stride * i, width) for i in range(num_windows))
    )
    excerpts_df = (
        valid_df.join(F.broadcast(sampled_keys_df), "lot", "left_semi")
        .withColumn("text", excerpt)
        .dropDuplicates(["lot"])
    )
    return excerpts_df.toArrow().sort_by("lot").to_pydict()


def _hash_subwords(chars: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Hash subwords into buckets. Row k holds the bucket of the (k + 2)-gram starting at each position, or 0 if none.

    Subwords never span words, but may include the boundary character at either end of a word.
    """
    size = len(chars)
    padded = np.pad(chars, (0, _MAX_SUBWORD_LENGTH))
    is_letter = padded != 0
    buckets = np.empty((_MAX_SUBWORD_LENGTH - 1, size), np.uint32)
    hashes = (chars + 1) * _SUBWORD_MULTIPLIER
    in_word = is_letter[:size] | is_letter[1 : size + 1]
    for offset in range(1, _MAX_SUBWORD_LENGTH):
        hashes = (
            hashes ^ (hashes >> 15) ^ padded[offset : size + offset]
        ) * _SUBWORD_MULTIPLIER
        buckets[offset - 1] = np.maximum(hashes >> (32 - bucket_bits), 1) * in_word
        in_word &= is_letter[offset : size + offset]
    return buckets


def _sample_windows(
    examples: list[tuple[np.ndarray, int]],
    count: int,
    width_range: tuple[int, int],
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the subwords and label of up to ``count`` random windows with log-uniform widths."""
    indices = rng.integers(len(examples), size=count)
    start_fractions = rng.random(count)
    for idx, start_fraction, width in zip(
        indices,
        start_fractions,
        np.exp(rng.uniform(*np.log(width_range), count)),
        strict=True,
    ):
        buckets, label = examples[idx]
        start = int(start_fraction * max(buckets.shape[1] - width, 0))
        window = buckets[:, start : start + int(width)]
        if len(subwords := window[window != 0]):
            yield subwords, label


def _fit_sgd(
    languages: list[str],
    examples: list[tuple[np.ndarray, int]],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimise the softmax loss with SGD, one window per step, decaying the learning rate linearly to zero.

    Embeddings are initialised to zero, so unseen subwords do not favour any language.
    """
    embeddings = np.zeros((2**config.bucket_bits, config.dimensions), np.float32)
    weights = rng.standard_normal((config.dimensions, len(languages)), np.float32)
    steps = config.steps_per_language * len(languages)
    for step, (subwords, label) in enumerate(
        _sample_windows(examples, steps, _TRAINING_WIDTHS, rng) if steps else ()
    ):
        buckets, counts = np.unique(subwords, return_counts=True)
        frequencies = (counts / len(subwords)).astype(np.float32)
        hidden = frequencies @ embeddings[buckets]
        gradient = _softmax(hidden @ weights)
        gradient[label] -= 1
        gradient *= config.learning_rate * (1 - step / steps)
        embeddings[buckets] -= frequencies[:, None] * (weights @ gradient)
        weights -= hidden[:, None] * gradient
    return LanguageModel(languages, embeddings, weights)


def _calibrate(
    model: LanguageModel,
    examples: list[tuple[np.ndarray, int]],
    rng: np.random.Generator,
) -> LanguageModel:
    """Grid-search the logit scaling that minimises log loss on windows ranging from partial words to long passages."""
    windows = list(
        _sample_windows(examples, _CALIBRATION_WINDOWS, _CALIBRATION_WIDTHS, rng)
    )
    if not windows:
        return model
    logits = (
        np.array(
            [model.embeddings[subwords].mean(axis=0) for subwords, _ in windows],
            np.float64,
        )
        @ model.weights
    )
    subword_counts, labels = np.array(
        [(len(subwords), label) for subwords, label in windows]
    ).T

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, subword_counts)[
                np.arange(len(labels)), labels
            ]
            + 1e-12
        ).mean()

    grid = product(
        np.geomspace(0.25, 16, 13).tolist(), np.geomspace(1, 256, 9).tolist()
    )
    return min(
        (
            model._replace(sharpness=scale, half_evidence=midpoint)
            for scale, midpoint in grid
        ),
        key=log_loss,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
