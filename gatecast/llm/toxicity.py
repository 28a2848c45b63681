"""Score documents for toxicity by matching clauses against a weighted grammar.

The grammar is fixed (see ``clause_grammar``). Two things are learned from labelled texts: additional
insults, in any language, and a calibration that maps the weight of the matched clauses and the text
length to a probability.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gatecast.llm.batches import BoundedCache, map_texts, cache_per_worker, encode_utf8
from gatecast.llm.clause_grammar import (
    STEM_MARK,
    ClauseAnalyzer,
    ClauseAnalysis,
    forms_of,
    iter_sentence_blocks,
)
from gatecast.llm.ordinal import sigmoid
from gatecast.plans.staging import stage

# A word or stem is learned as an insult if the fraction of its occurrences in toxic texts is at least
# MIN_PRECISION and its log-likelihood ratio against the base rate is at least MIN_EVIDENCE.
MIN_PRECISION = 0.8
MIN_EVIDENCE = 10.0

# A task flushes its partial counts once a counter holds this many forms.
MAX_FORMS_IN_MEMORY = 500_000

# Prior log-odds coefficients for the intercept, log weight and log length. Under the prior, one
# insult directed at a person makes a sentence toxic, while a long text needs more.
PRIOR_CALIBRATION = (3.5, 5.0, -1.5)
PRIOR_STRENGTH = 0.5
NEWTON_STEPS = 30

# Added before taking logarithms, so that texts with no matches or no words have finite log-odds.
WEIGHT_OFFSET = 0.25
LENGTH_OFFSET = 30

SCORE_SCHEMA = (
    "score double, n_tokens long, n_clauses long, weight double, worst_clause string"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier with learned insult weights and calibration. The defaults detect common English abuse."""

    insults: Mapping[str, float] | None = None
    calibration: tuple[float, float, float] = PRIOR_CALIBRATION

    @classmethod
    def fit(cls, examples: DataFrame, max_insults: int = 50_000) -> "ToxicityModel":
        """Fit the model on deduplicated ``text, label`` rows, where label 1 is toxic and 0 is non-toxic.

        Words are counted on the cluster. The driver collects the top ``max_insults`` by log-likelihood
        ratio, plus three values per example, so the examples should be a bounded sample.
        """
        examples = examples.where("label IN (0, 1)").select(
            encode_utf8("text").alias("text"), expr("label = 1 AS toxic")
        )
        examples = stage(examples.distinct(), "examples")
        uncalibrated = cls(_learn_insult_weights(examples, max_insults))
        analysis = uncalibrated.verdict(
            examples.sparkSession, col("text").cast("string")
        )
        calibration_data = (
            examples.select("toxic", analysis.alias("_"))
            .select("_.weight", "_.n_tokens", "toxic")
            .toArrow()
        )
        weights, lengths, labels = (
            column.to_numpy() for column in calibration_data.columns
        )
        return cls(
            uncalibrated.insults,
            _calibrate(_build_calibration_features(weights, lengths), labels),
        )

    def assess(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``id_column, score, predicted, n_clauses, worst_clause`` for every row, without a shuffle.

        The score depends only on the text, and ``predicted`` is 1 if the score is at least 0.5. A
        null or empty text scores near zero. Null ids and duplicate rows pass through, and other
        columns are ignored.
        """
        scored = docs.select(
            id_column, self.verdict(docs.sparkSession, text_column).alias("_")
        )
        predicted = expr("int(_.score >= 0.5) AS predicted")
        return scored.select(
            id_column, "_.score", predicted, "_.n_clauses", "_.worst_clause"
        )

    def select(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Filter out rows predicted to be toxic, preserving all columns."""
        return docs.where(self.verdict(docs.sparkSession, text_column)["score"] < 0.5)

    def verdict(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct with the toxicity score and clause analysis of the full text."""
        get_analyzer = cache_per_worker(spark, ClauseAnalyzer, dict(self.insults or {}))
        calibration = self.calibration

        def score_batch(texts: list[bytes]) -> pa.Array:
            lengths, n_clauses, weights, worst_clauses = zip(
                *map(get_analyzer().read, texts), strict=True
            )
            scores = sigmoid(
                _build_calibration_features(np.array(weights), np.array(lengths))
                @ calibration
            )
            columns = [
                *map(pa.array, (scores, lengths, n_clauses, weights)),
                pa.array(worst_clauses, pa.string()),
            ]
            return pa.StructArray.from_arrays(
                columns, ["score", *ClauseAnalysis._fields]
            )

        return map_texts(text, score_batch, SCORE_SCHEMA)


def _learn_insult_weights(examples: DataFrame, max_insults: int) -> dict[str, float]:
    base_rate = examples.selectExpr("avg(int(toxic))").first()[0]
    if base_rate in (None, 0, 1):
        return {}
    counts = examples.mapInArrow(
        _count_forms, "form string, toxic boolean, n long"
    ).groupBy("form")
    counts = counts.agg(expr("sum(IF(toxic, n, 0)) AS n_toxic"), F.sum("n").alias("n"))
    log_likelihood_ratio = (
        f"n_toxic * ln(n_toxic / n / {base_rate}D)"
        f" + coalesce((n - n_toxic) * ln((1 - n_toxic / n) / {1 - base_rate}D), 0)"
    )
    candidates = counts.where(
        f"n_toxic >= {MIN_PRECISION} * n AND {log_likelihood_ratio} >= {MIN_EVIDENCE}"
    )
    top_candidates = candidates.orderBy(
        expr(log_likelihood_ratio).desc(), "form"
    ).limit(max_insults)
    insults = top_candidates.selectExpr(
        "form", "n_toxic", "n_toxic / (n + 1) AS weight"
    ).collect()

    # A stem with no more toxic matches than one of its longer forms would only add false positives.
    redundant = {
        (stem, n)
        for form, n, _ in insults
        for stem in forms_of(form.rstrip(STEM_MARK))[1:]
        if stem != form
    }
    return {form: weight for form, n, weight in insults if (form, n) not in redundant}


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words and stems by label within a partition. A word is counted once per text."""
    counts = {False: Counter(), True: Counter()}
    forms_cache = BoundedCache(forms_of, max_entries=2**16)

    def flush(toxic: bool) -> pa.RecordBatch:
        buffered, counts[toxic] = counts[toxic], Counter()
        return pa.record_batch(
            {
                "form": list(buffered),
                "toxic": np.full(len(buffered), toxic),
                "n": list(buffered.values()),
            }
        )

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
            words = set(chain.from_iterable(iter_sentence_blocks(text.as_py())))
            counts[toxic].update(
                chain.from_iterable(map(forms_cache.__getitem__, words))
            )
            if len(counts[toxic]) >= MAX_FORMS_IN_MEMORY:
                yield flush(toxic)
    yield from [flush(toxic) for toxic in (False, True) if counts[toxic]]


def _build_calibration_features(weights: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(weights)),
            np.log(weights + WEIGHT_OFFSET),
            np.log(lengths + LENGTH_OFFSET),
        ]
    )


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Fit a logistic regression, regularized toward the prior to stay stable on small or single-class samples."""
    calibration = np.array(PRIOR_CALIBRATION)
    for _ in range(NEWTON_STEPS):
        scores = sigmoid(features @ calibration)
        gradient = features.T @ (scores - labels) + PRIOR_STRENGTH * (
            calibration - PRIOR_CALIBRATION
        )
        hessian = (
            features.T * scores * (1 - scores)
        ) @ features + PRIOR_STRENGTH * np.eye(len(calibration))
        step = np.linalg.solve(hessian, gradient)
        calibration -= step / max(1, np.abs(step).max())
    return tuple(calibration.tolist())
