"""A toxicity classifier regularized to reduce bias against identity terms.

Abusive text often names its target group, so a naive classifier learns that the name is toxic.
Counterfactual logit pairing mitigates this by penalizing any change in score when the identity
terms in a labelled sentence are swapped (Garg et al., "Counterfactual fairness in text
classification through robustness", 2019). The model is a logistic regression on word features,
fitted on a bounded sample and applied to all documents in parallel.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.arrays import slices
from leadloom.llm.columns import select_and_cast
from leadloom.llm.word_features import BagOfWords, word_weight
from leadloom.sinks.files import Folder
from leadloom.workspace import materialize

# Terms on the same line are interchangeable in counterfactual swaps.
IDENTITY_TERMS = (
    "gay lesbian bisexual queer straight heterosexual homosexual transgender",
    "christian muslim jewish buddhist hindu catholic protestant sikh atheist",
    "christians muslims jews buddhists hindus catholics protestants sikhs atheists",
    "black white asian african european hispanic latino arab indian chinese mexican american",
    "blacks whites asians africans europeans latinos arabs indians mexicans americans immigrants",
    "woman man girl boy",
    "women men girls boys",
    "female male nonbinary",
    "deaf blind disabled autistic elderly young",
    "frauen männer christen muslime juden schwule lesben ausländer",
    "femmes hommes chrétiens musulmans juifs homosexuels lesbiennes immigrés",
    "mujeres hombres cristianos musulmanes judíos homosexuales lesbianas inmigrantes",
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]{1,500}")
_TRAINING_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. The first two fields limit the data collected to the driver.

    Up to `rows_per_label` documents per label are sampled by hash, capped at `bytes_per_label`.
    A feature is selected if it is at least `min_lift` times as frequent in toxic texts as in clean
    ones and its G-test statistic is at least `min_evidence`. Set `counterfactual_weight` to 0 to
    disable the counterfactual penalty.
    """

    rows_per_label: int = 5000
    bytes_per_label: int = 12 << 20
    min_lift: float = 3.0
    min_evidence: float = 10.0
    ridge: float = 0.05
    counterfactual_weight: float = 5.0
    identity_terms: tuple[str, ...] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with one weight per feature in `vocabulary`."""

    vocabulary: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's highest passage toxicity probability, assuming balanced classes."""
        logits = BagOfWords(texts).heaviest_passages(self.vocabulary, self.weights)
        return _sigmoid(logits + self.intercept)


def save_model(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Write `model` to a new file `model.json` in `folder`, on any storage accessible to Spark."""
    fields = {name: np.asarray(value).tolist() for name, value in vars(model).items()}
    Folder(spark, folder).write_json("model.json", fields)


def load_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load a model written by `save_model`. Its scores match the original's exactly."""
    fields = Folder(spark, folder).read_json("model.json")
    vocabulary = np.array(fields["vocabulary"], np.uint64)
    return ToxicityModel(
        vocabulary, np.array(fields["weights"], float), fields["intercept"]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `(doc_id, score)` for every row, with a score in [0, 1] based only on its full `text`.

    Null and empty texts score the same as a text with no model features. Rows with null or
    duplicate ids are still scored. Other columns are ignored, and empty input returns no rows.
    Each text is scored in full by a single task, using memory proportional to its length.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = ToxicityModel(**broadcast_model.value).probabilities(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return select_and_cast(docs, doc_id="long", text="string").mapInArrow(
        score_batches, "doc_id long, score double"
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents whose `toxic` value in `labels` is 0 or 1.

    Labels that are null, have a null id or match no document are ignored. Texts are deduplicated,
    and count as toxic if any duplicate is labelled toxic. If either class is missing, the model
    predicts the smoothed toxic rate for every text, or 0.5 if there are no labels.
    """
    sample = _sample_training_docs(docs, labels, config)
    return fit_texts(sample["text"].to_pylist(), sample["toxic"].to_numpy(), config)


def fit_texts(
    texts: Sequence[str], toxic: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Minimize class-balanced log loss plus the mean squared logit change under identity swaps."""
    n_toxic = int(toxic.sum())
    n_clean = int(len(toxic) - toxic.sum())
    if not (n_toxic and n_clean):
        odds = (n_toxic + 1) / (n_clean + 1)
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), float(np.log(odds)))
    vocabulary = _select_features(texts, toxic, config)
    terms, swap_moments = compute_identity_swap_moments(texts, config.identity_terms)
    text_matrix = _DesignMatrix(texts, vocabulary)
    term_matrix = _DesignMatrix(terms, vocabulary)
    sample_weights = np.where(toxic, 0.5 / n_toxic, 0.5 / n_clean)
    ridge = config.ridge / len(toxic)
    penalty = config.counterfactual_weight * swap_moments / word_weight(1) ** 2

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:-1]
        intercept = parameters[-1]
        logits = text_matrix.times(weights) + intercept
        term_logits = term_matrix.times(weights)
        residuals = sample_weights * (_sigmoid(logits) - toxic)
        half_penalty_grad = penalty @ term_logits
        loss = sample_weights @ (np.logaddexp(0, logits) - toxic * logits)
        loss += ridge * weights @ weights + term_logits @ half_penalty_grad
        gradient = text_matrix.transposed_times(
            residuals
        ) + term_matrix.transposed_times(2 * half_penalty_grad)
        return loss, np.append(gradient + 2 * ridge * weights, residuals.sum())

    solution = _minimize_lbfgs(objective, np.zeros(len(vocabulary) + 1))
    return ToxicityModel(vocabulary, solution[:-1], float(solution[-1]))


def compute_identity_swap_moments(
    texts: Sequence[str], groups: Sequence[str]
) -> tuple[list[str], np.ndarray]:
    """Return the identity terms and a matrix M where `t @ M @ t` is the mean squared logit change.

    The vector t holds each term's contribution to the logit. The mean is over all counterfactual
    variants of sentences containing identity terms. Logits are additive over words, so only the
    swapped terms affect the change, and M summarizes any number of sentences exactly.
    """
    term_lookup = {
        term: (group.split(), i)
        for group in groups
        for i, term in enumerate(group.split())
    }
    term_ids = {term: term_id for term_id, term in enumerate(term_lookup)}
    sentence_counts = Counter()
    for text in texts:
        for sentence in _SENTENCE_PATTERN.findall(text.lower()):
            words = re.findall(r"\w+", sentence)
            sentence_counts[
                tuple(sorted(word for word in words if word in term_lookup)), len(words)
            ] += 1
    moments = np.zeros((len(term_lookup), len(term_lookup)))
    n_pairs = 0
    for (terms, length), count in sentence_counts.items():
        for shift in range(
            1, max((len(term_lookup[term][0]) for term in terms), default=0)
        ):
            count_deltas = Counter(terms)
            count_deltas.subtract(
                group[(pos + shift) % len(group)]
                for group, pos in map(term_lookup.get, terms)
            )
            changed_ids = [term_ids[term] for term in count_deltas]
            scaled_deltas = np.array(list(count_deltas.values())) * word_weight(length)
            moments[np.ix_(changed_ids, changed_ids)] += count * np.outer(
                scaled_deltas, scaled_deltas
            )
            n_pairs += count
    return list(term_lookup), moments / max(n_pairs, 1)


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect a training sample, broadcasting sampled ids to filter documents without a shuffle."""
    labels_df = select_and_cast(labels, doc_id="long", toxic="int").where(
        "doc_id IS NOT NULL"
    )
    labels_df = labels_df.withColumn("lot", F.xxhash64("doc_id"))
    clean_df, toxic_df = (
        labels_df.where(F.col("toxic") == label)
        .orderBy("lot")
        .limit(config.rows_per_label)
        for label in (0, 1)
    )
    texts_df = select_and_cast(docs, doc_id="long", text="string")
    texts_df = texts_df.where(F.octet_length("text") <= config.bytes_per_label)
    sample_df = materialize(
        texts_df.join(F.broadcast(clean_df.union(toxic_df)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.xxhash64("text").alias("lot"))
    )
    sizes = (
        sample_df.selectExpr("lot", "toxic", "octet_length(text) AS size")
        .toArrow()
        .to_pandas()
    )
    cumulative_bytes = sizes.sort_values("lot").groupby("toxic")["size"].cumsum()
    hash_cutoffs = (
        sizes[cumulative_bytes.sort_index() <= config.bytes_per_label]
        .groupby("toxic")["lot"]
        .max()
    )
    predicates = [
        f"toxic = {label} AND lot <= {cutoff}" for label, cutoff in hash_cutoffs.items()
    ]
    return sample_df.where(" OR ".join(predicates) or "false").toArrow().sort_by("lot")


def _iter_bag_of_words_batches(
    texts: Sequence[str],
) -> Iterator[tuple[int, BagOfWords]]:
    offset = 0
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    for chunk in slices([batch], _TRAINING_SLICE_BYTES):
        yield offset, BagOfWords(chunk["text"])
        offset += len(chunk)


def _select_features(
    texts: Sequence[str], toxic: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Select features that are overrepresented in toxic texts, using lift and a G-test."""
    features = np.empty(0, np.uint64)
    doc_freqs = np.empty((2, 0))
    for offset, bags in _iter_bag_of_words_batches(texts):
        batch_features = pd.unique(bags.features.ravel())
        text_idx, feature_idx, _ = bags.counts(batch_features)
        codes, features = pd.factorize(np.append(features, batch_features))
        n_seen = doc_freqs.shape[1]
        doc_freqs = np.pad(doc_freqs, ((0, 0), (0, len(features) - n_seen)))
        np.add.at(
            doc_freqs, (toxic[offset + text_idx], codes[n_seen + feature_idx]), 1.0
        )
    class_proportions = (doc_freqs.sum(axis=1, keepdims=True) + 1) / (
        doc_freqs.sum() + 2
    )
    rates = doc_freqs / class_proportions
    g_statistic = 2 * (
        doc_freqs * np.log(np.maximum(rates, 1e-9) / doc_freqs.sum(axis=0))
    ).sum(axis=0)
    g_statistic[rates[1] < config.min_lift * rates[0]] = 0
    return np.sort(features[g_statistic >= config.min_evidence])


class _DesignMatrix:
    """A sparse matrix of scaled feature counts, with one row per text."""

    def __init__(self, texts: Sequence[str], vocabulary: np.ndarray):
        self._shape = len(texts), len(vocabulary)
        parts = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for offset, bags in _iter_bag_of_words_batches(texts):
            text_idx, feature_idx, count = bags.counts(vocabulary)
            parts.append((offset + text_idx, feature_idx, count * bags.scale[text_idx]))
        self._row, self._column, self._value = map(np.concatenate, zip(*parts))

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._row, self._value * vector[self._column], self._shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._column, self._value * vector[self._row], self._shape[1]
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _minimize_lbfgs(
    objective: Callable, x: np.ndarray, max_iter: int = 500
) -> np.ndarray:
    """Run L-BFGS with backtracking on a convex `objective` that returns its value and gradient."""
    (value, gradient), history = objective(x), []
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-8:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(x + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        if trial[0] >= value:
            break
        history = [*history[-9:], (direction, trial[1] - gradient)]
        x, (value, gradient) = x + direction, trial
    return x
