"""Toxicity scoring by multiple-instance learning: labels are per document, scores per sentence.

A sentence is toxic with probability ``1 - exp(-w)``, where w is the summed weight of its cues (word
and stem features). A document is toxic if any sentence is, or with a small leak probability that
covers unmodelled causes. This noisy-OR keeps one insult from being diluted by a long text, and
since a sentence without cues contributes nothing, length alone does not increase the score.
"""

import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from math import expm1, fsum, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    Columns,
    rows_to_columns,
    map_texts,
    iter_rows,
    find_run_offsets,
)
from holdfast.llm.documents import SENTENCE_PATTERN, select_texts, sanitize_text
from holdfast.llm.storage import Store, working_tables
from holdfast.operators.frames import union_all
from holdfast.vocabulary import SEED

THRESHOLD = 0.3
STEM_CHARS = range(3, 10)
WORD_CACHE_SIZE = 200_000
EM_ROUNDS = 400
MIN_WEIGHT = 1e-3
# Pseudo-count prior on the leak, which keeps it above zero when cues explain every example.
UNEXPLAINED_DOCUMENTS = 0.5

_WORD = re.compile(r"\w+")
_SCORES_SCHEMA = "doc_id long, score double, offending array<struct<start: int, end: int, score: double>>"


def words_of(text: str) -> set[str]:
    return set(_WORD.findall(text.casefold()))


def cues_of(word: str) -> list[str]:
    """Return the word and its prefix stems, which generalise to unseen inflections."""
    return [
        word,
        *(word[:length] + "-" for length in STEM_CHARS if length <= len(word)),
    ]


class _CueMatcher(dict):
    """Lazily populated cache that maps each word to its matching cues."""

    def __init__(self, cues: Collection[str]):
        self._cues = frozenset(cues)

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        return self.setdefault(word, tuple(self._cues.intersection(cues_of(word))))

    def suspects(self, text: str) -> Iterator[tuple[int, int, list[str]]]:
        """Yield the start and end of each matching sentence, and the cues of its distinct words."""
        if matched_words := set(filter(self.__getitem__, words_of(text))):
            for sentence in SENTENCE_PATTERN.finditer(text):
                if words := words_of(sentence[0]) & matched_words:
                    yield *sentence.span(), [
                        cue for word in words for cue in self[word]
                    ]


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with per-cue ``weights`` and a baseline ``leak`` added to every document."""

    weights: Mapping[str, float]
    leak: float

    @cached_property
    def _finder(self) -> _CueMatcher:
        return _CueMatcher(self.weights)

    def judge(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Return the toxicity probability, and each matching sentence's span and probability."""
        matches = self._finder.suspects(text)
        spans = [(*span, fsum(map(self.weights.get, cues))) for *span, cues in matches]
        total = self.leak + sum(weight for _, _, weight in spans)
        return -expm1(-total), [
            (start, end, -expm1(-weight)) for start, end, weight in spans
        ]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 10_000,
    max_cues: int = 2_000,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Fit the model to the documents whose ``doc_id`` has a ``toxic`` of 0 or 1 in ``labels``.

    Training uses a deterministic sample of at most ``max_per_class`` ids per class, reweighted to
    the class size. Candidate cues are the ``max_cues`` most associated with toxic documents.
    ``penalty`` is the L2 regularisation strength, which spreads weight across co-occurring cues; it
    is increased for cues whose association could be spurious. An id with conflicting labels is
    treated as toxic. Without toxic examples, every score is 0.
    """
    with working_tables(docs.sparkSession, "toxicity") as store:
        examples = store(_sample_labelled_docs(docs, labels, max_per_class, store))
        penalty_factors = _select_candidate_cues(examples, max_cues, store)
        bags = map_texts(
            examples,
            partial(_to_bags, list(penalty_factors), _CueMatcher(penalty_factors)),
            "doc_id long, toxic boolean, weight double, sentences array<array<int>>",
        )
        return _fit(bags.toArrow().sort_by("doc_id"), penalty_factors, penalty)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``offending`` and ``predicted`` for each input row.

    ``predicted`` is 1 if the score is at least ``threshold``. ``offending`` holds the character
    offsets and scores of the sentences that individually reach the threshold. A null or empty text
    gets the baseline score from the leak.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        results = map(model.judge, batch["text"].to_pylist())
        rows = [
            (score, [s for s in spans if s[2] >= threshold]) for score, spans in results
        ]
        return rows_to_columns(rows, "score", "offending") | {"doc_id": batch["doc_id"]}

    scores = map_texts(select_texts(docs), score_batch, _SCORES_SCHEMA)
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below the threshold, in one pass without a shuffle."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array((model.judge(text.as_py())[0] for text in texts), pa.float64())

    return docs.filter(score(sanitize_text()) < threshold)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limit: int, store: Store
) -> DataFrame:
    toxic = F.col("toxic").cast("int")
    valid_labels = labels.filter(toxic.isin(0, 1) & F.col("doc_id").isNotNull())
    valid_labels = store(
        valid_labels.groupBy("doc_id").agg(F.max(toxic == 1).alias("toxic"))
    )
    class_sizes = {False: 0, True: 0} | dict(
        valid_labels.groupBy("toxic").count().collect()
    )
    sample = union_all(
        valid_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64(F.lit(SEED), "doc_id"))
        .limit(limit)
        .withColumn("weight", F.lit(max(1.0, size / limit)))
        for label, size in class_sizes.items()
    )
    examples = select_texts(docs).join(F.broadcast(sample), "doc_id")
    return examples.groupBy("doc_id", "toxic", "weight").agg(
        F.max("text").alias("text")
    )


def _select_candidate_cues(
    examples: DataFrame, limit: int, store: Store
) -> dict[str, float]:
    """Return the top cues by log-likelihood ratio, each mapped to a penalty factor.

    A cue must occur in at least two toxic documents. The best of n unrelated cues reaches a ratio
    of about log n by chance. The factor is 1 at or above that, and ``(log n / ratio) ** 2`` below.
    """
    toxic_rate = examples.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0

    def llr_term(observed: Column, expected_rate: float) -> Column:
        ratio = observed / (F.col("holders") * expected_rate)
        return F.when(observed > 0, observed * F.log(ratio)).otherwise(0.0)

    n_toxic = F.col("toxic_holders")
    llr = llr_term(n_toxic, toxic_rate) + llr_term(
        F.col("holders") - n_toxic, 1 - toxic_rate
    )
    counts = store(
        map_texts(examples, _count_cues, "cue string, toxic_sum long, toxic_count long")
        .groupBy("cue")
        .agg(
            F.sum("toxic_sum").alias("toxic_holders"),
            F.sum("toxic_count").alias("holders"),
        )
    )
    top_cues = (
        counts.filter(
            (n_toxic >= 2) & (n_toxic > F.col("holders") * toxic_rate) & (llr > 0)
        )
        .select("cue", llr.alias("association"))
        .orderBy(F.desc("association"), "cue")
        .limit(limit)
    )
    chance_llr = log(counts.count() or 1)
    return {
        cue: max(1.0, chance_llr / cue_llr) ** 2 for cue, cue_llr in top_cues.collect()
    }


def _count_cues(batch: pa.RecordBatch) -> Columns:
    """Compute each cue's document frequency, overall and among toxic documents."""
    doc_words = pa.array(
        map(words_of, batch["text"].to_pylist()), pa.list_(pa.string())
    )
    words = doc_words.flatten().dictionary_encode()
    word_cues = pa.array(
        map(cues_of, words.dictionary.to_pylist()), pa.list_(pa.string())
    )
    encoded_cues = word_cues.flatten().dictionary_encode()
    cues = pa.ListArray.from_arrays(word_cues.offsets, encoded_cues.indices).take(
        words.indices
    )
    documents = (
        doc_words.value_parent_indices().take(cues.value_parent_indices()).to_numpy()
    )
    n_cues = len(encoded_cues.dictionary)
    pairs = np.sort(documents * n_cues + cues.flatten().to_numpy())
    doc_idx, cue_idx = np.divmod(pairs[find_run_offsets(pairs)[:-1]], n_cues)
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_idx]
    return {
        "cue": encoded_cues.dictionary,
        "toxic_sum": np.bincount(cue_idx[is_toxic], minlength=n_cues),
        "toxic_count": np.bincount(cue_idx, minlength=n_cues),
    }


def _to_bags(
    candidates: Sequence[str], finder: _CueMatcher, batch: pa.RecordBatch
) -> Columns:
    cue_to_index = {cue: index for index, cue in enumerate(candidates)}
    rows = [
        (
            *example,
            [sorted(map(cue_to_index.get, cues)) for *_, cues in finder.suspects(text)],
        )
        for *example, text in iter_rows([batch], "doc_id", "toxic", "weight", "text")
    ]
    return rows_to_columns(rows, "doc_id", "toxic", "weight", "sentences")


def _fit(
    bags: pa.Table, penalty_factors: Mapping[str, float], penalty: float
) -> ToxicityModel:
    """Fit by expectation-maximisation of the penalised log-likelihood, which is concave.

    The E-step splits responsibility for each toxic document among its sentences by their current
    scores. The M-step solves ``exposure * w + ridge * w ** 2 = expected`` for each cue's weight w,
    where ``expected`` is the expected count attributed to that cue.
    """
    if not pc.any(bags["toxic"]).as_py():
        return ToxicityModel({}, 0.0)
    is_toxic = bags["toxic"].to_numpy()
    sample_weights = bags["weight"].to_numpy()
    sentences = bags["sentences"].combine_chunks()
    sentence_to_doc = sentences.value_parent_indices().to_numpy()
    sentence_idx = sentences.flatten().value_parent_indices().to_numpy()
    cue_idx = sentences.flatten().flatten().to_numpy().astype(np.intp)
    doc_idx = sentence_to_doc[sentence_idx]
    exposure = np.bincount(cue_idx, sample_weights[doc_idx], len(penalty_factors))
    ridge = penalty * np.fromiter(penalty_factors.values(), float)

    weights = np.full(len(penalty_factors), 0.1)
    leak = 0.1
    for _ in range(EM_ROUNDS):
        sentence_weights = np.bincount(
            sentence_idx, weights[cue_idx], len(sentence_to_doc)
        )
        probs = -np.expm1(
            -leak - np.bincount(sentence_to_doc, sentence_weights, len(is_toxic))
        )
        doc_scale = np.divide(
            sample_weights, probs, out=np.zeros(len(is_toxic)), where=is_toxic
        )
        expected = weights * np.bincount(
            cue_idx, doc_scale[doc_idx], len(penalty_factors)
        )
        weights = (
            2 * expected / (exposure + np.sqrt(exposure**2 + 4 * ridge * expected))
        )
        leak = (leak * doc_scale.sum() + UNEXPLAINED_DOCUMENTS) / (
            sample_weights.sum() + 1
        )
    cue_weights = zip(penalty_factors, weights.tolist())
    return ToxicityModel(
        {cue: w for cue, w in cue_weights if w >= MIN_WEIGHT}, float(leak)
    )
