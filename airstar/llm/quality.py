"""Quality filtering by weak supervision.

Each labeling rule votes good or bad on a document, or abstains. Expectation-maximisation estimates each rule's accuracy
from the agreement between rules alone (Dawid and Skene, 1979). Documents are filtered on their posterior probability of
being good, so one unreliable rule cannot reject them. The model is fitted on all documents, aggregated by vote pattern.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, exp, expr, get, lit, when

from airstar.llm.blocks import apply_text_kernel, sum_segments, to_utf8_bytes
from airstar.llm.corpus import select_id_and_text, join_by_doc_id, read_documents
from airstar.llm.tokens import TokenizedTexts, softmax
from airstar.runtime import materialize_as_table

# Limits the vote patterns collected to the driver to 3 ** MAX_RULES.
MAX_RULES = 12
QUALITY_THRESHOLD = 0.5
SYMBOLS = "[#*$%&|<>]"

# Signals that count the words matching a regex.
_WORD_PATTERNS = {
    "n_letter_words": r"\pL",
    "n_plain_words": r"""^["'(\pP]?[\pL\pM]+(['’-][\pL\pM]+)*\pP?[.,;:!?"')]?$""",
    "n_shouted_words": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "n_small_words": r"^\p{Ll}{1,3}$",
    "n_sentence_ends": r"""[.!?。！？]["')]?$""",
}
_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
)
_SHORT_OR_REPETITIVE = "n_words < 50 OR 2 * n_repeat_words > n_words"


@dataclass(frozen=True)
class LabelingRule:
    """A rule that votes on the SQL expression ``measure``: 1 within ``good``, -1 outside ``tolerated``, else 0 (abstain)."""

    name: str
    measure: str
    good: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        measure = expr(self.measure)
        return (
            when(measure.between(*self.good), 1)
            .when(~measure.between(*self.tolerated), -1)
            .otherwise(0)
        )


def _per_word(signal: str) -> str:
    return f"CASE WHEN n_words >= 20 THEN {signal} / n_words END"


LABELING_RULES = (
    LabelingRule(
        "word_length", _per_word("word_chars"), good=(3, 8), tolerated=(2, 10)
    ),
    LabelingRule("symbols", _per_word("n_symbols"), good=(0, 0.03), tolerated=(0, 0.1)),
    LabelingRule(
        "letters", _per_word("n_letter_words"), good=(0.9, 1), tolerated=(0.8, 1)
    ),
    LabelingRule(
        "plain_words", _per_word("n_plain_words"), good=(0.85, 1), tolerated=(0.7, 1)
    ),
    LabelingRule(
        "shouting", _per_word("n_shouted_words"), good=(0, 0.1), tolerated=(0, 0.25)
    ),
    LabelingRule(
        "function_words",
        _per_word("n_small_words"),
        good=(0.15, 0.7),
        tolerated=(0.1, 0.8),
    ),
    LabelingRule(
        "sentences",
        _per_word("n_sentence_ends"),
        good=(0.02, 0.2),
        tolerated=(0.005, 0.35),
    ),
    LabelingRule(
        "repeated_phrases",
        _per_word("n_repeat_words"),
        good=(0, 0.2),
        tolerated=(0, 0.35),
    ),
    LabelingRule(
        "vocabulary",
        _per_word("n_distinct_words * sqrt(n_words)"),
        good=(4, np.inf),
        tolerated=(3, np.inf),
    ),
    LabelingRule(
        "repeated_lines",
        "CASE WHEN n_lines >= 3 THEN n_dup_lines / n_lines END",
        good=(0, 0.1),
        tolerated=(0, 0.3),
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's accuracy on good and bad documents when it votes."""

    prior: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, doc_counts: np.ndarray, max_iterations: int = 500
    ) -> LabelModel:
        """Fit the model to distinct rows of ``votes`` (1, 0 or -1 per rule), weighted by ``doc_counts``.

        Pseudo-counts that assume mostly accurate rules break the class symmetry and stabilise the fit on small corpora.
        """

        def estimate_rate(
            successes: np.ndarray,
            trials: np.ndarray,
            prior_mean: float,
            pseudo_count: float = 10,
        ) -> np.ndarray:
            return (successes + pseudo_count * prior_mean) / (trials + pseudo_count)

        p_good = 0.5 ** (votes < 0).sum(axis=1)
        for _ in range(max_iterations):
            good_weights = doc_counts * p_good
            bad_weights = doc_counts * (1 - p_good)
            acc_good = estimate_rate(
                good_weights @ (votes > 0), good_weights @ (votes != 0), prior_mean=0.95
            )
            acc_bad = estimate_rate(
                bad_weights @ (votes < 0), bad_weights @ (votes != 0), prior_mean=0.5
            )
            # Clamp the accuracy so that a rule can be uninformative, but its vote is never inverted.
            model = cls(
                estimate_rate(good_weights.sum(), doc_counts.sum(), prior_mean=0.8),
                acc_good,
                np.maximum(acc_bad, 1 - acc_good),
            )
            prev_p_good = p_good
            p_good = model.posteriors(votes)
            if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
                break
        return model

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        prior_log_odds, pos_weights, neg_weights = self._log_odds()
        log_odds = (
            prior_log_odds + (votes > 0) @ pos_weights + (votes < 0) @ neg_weights
        )
        return softmax(np.column_stack([log_odds, np.zeros(len(log_odds))]))[:, 0]

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        log_odds, pos_weights, neg_weights = self._log_odds()
        for vote, pos_weight, neg_weight in zip(
            votes, pos_weights.tolist(), neg_weights.tolist(), strict=True
        ):
            log_odds = get(lit([neg_weight, 0.0, pos_weight]), vote + 1) + log_odds
        return 1 / (1 + exp(-log_odds))

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of being good, and each rule's log-likelihood ratios for a good and a bad vote."""
        acc_good = self.accuracy_on_good
        acc_bad = self.accuracy_on_bad
        return (
            float(np.log(self.prior / (1 - self.prior))),
            np.log(acc_good / (1 - acc_bad)),
            np.log((1 - acc_good) / acc_bad),
        )


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the signal columns used by the rules. Words are split on ASCII whitespace, and a null text has no words.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text.
    """
    return apply_text_kernel(
        docs,
        _compute_signals,
        ", ".join(f"{name} bigint" for name in (*_SIGNALS, *_WORD_PATTERNS)),
        1024 * 1024,
    )


def fit_label_model(
    signals: DataFrame, rules: Sequence[LabelingRule] = LABELING_RULES
) -> LabelModel:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give from 1 to {MAX_RULES} rules.")
    pattern_counts = signals.groupBy(
        *[rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules)]
    ).count()
    patterns = np.array(sorted(pattern_counts.collect()), np.int64).reshape(
        -1, len(rules) + 1
    )
    return LabelModel.fit(patterns[:, :-1], patterns[:, -1])


def assess_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    model: LabelModel | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, signals, ``objections`` (names of rules voting bad) and posterior ``quality``.

    If all rules abstain, as for an empty text, the quality equals the model's prior. A supplied ``model`` must have
    been fitted with the same rules; by default, one is fitted on ``docs``.
    """
    signals = materialize_as_table(
        with_quality_signals(select_id_and_text(docs)).drop("text")
    )
    quality = (model or fit_label_model(signals, rules)).posterior(
        [rule.vote() for rule in rules]
    )
    failed_rules = concat_ws(",", *[when(rule.vote() < 0, rule.name) for rule in rules])
    return signals.withColumns({"objections": failed_rules, "quality": quality})


def remove_low_quality_documents(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    model: LabelModel | None = None,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Drop documents that score below ``threshold``, have fewer than 50 words or consist mostly of repeated text.

    Rows that share a ``doc_id``, including null, are all dropped if any fails. Remaining rows are returned unchanged.
    """
    rejected = assess_quality(docs, rules, model).filter(
        ~_passes_quality_filter(threshold)
    )
    return join_by_doc_id(docs, rejected.select("doc_id").distinct(), "left_anti")


def _passes_quality_filter(threshold: float) -> Column:
    return ~expr(_SHORT_OR_REPETITIVE) & (col("quality") >= threshold)


def _compute_signals(texts: pa.Array) -> dict:
    encoded = to_utf8_bytes(texts)
    words = TokenizedTexts.split(encoded, r"[^\x20\x09-\x0d]")
    vocabulary = words.vocabulary.cast(pa.large_string())
    text_indices = words.owners
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    ]
    text_word_ids = _factorize_pairs(text_indices, words.ids)
    is_first_occurrence = np.diff(np.maximum.accumulate(text_word_ids), prepend=-1) > 0
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(vocabulary)),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).cast(pa.int64()),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": sum_segments(
            _in_repeated_trigram(text_word_ids), words.offsets, np.int64
        ),
        "n_distinct_words": sum_segments(is_first_occurrence, words.offsets, np.int64),
    } | {
        name: words.total(pc.match_substring_regex(vocabulary, pattern))
        for name, pattern in _WORD_PATTERNS.items()
    }


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each distinct pair as a zero-based id, in order of first appearance."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _in_repeated_trigram(ids: np.ndarray) -> np.ndarray:
    """Flag words in repeated trigrams. Texts never share ids, so a trigram spanning two texts cannot repeat."""
    trigram_ids = _factorize_pairs(_factorize_pairs(ids[:-2], ids[1:-1]), ids[2:])
    starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    covered = np.zeros(len(ids), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return covered


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and filter result. Texts under 50 words or mostly repeated are always rejected."""
    return assess_quality(read_documents(spark, data_dir)).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        expr(_SHORT_OR_REPETITIVE).alias("base_failed"),
        _passes_quality_filter(QUALITY_THRESHOLD).alias("kept"),
        "quality",
        "objections",
    )
