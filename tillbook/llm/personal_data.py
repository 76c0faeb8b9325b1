"""Finding personal data by weak supervision, without a single labelled example.

Patterns propose candidate spans, and the labelers of `labelers` vote on them. The counts of all vote patterns in
the corpus give each labeler's reliability, and so a soft label for each candidate. A classifier trained on those
labels has the last word. Every step over the corpus is Spark SQL, the classifier included.

Texts of any length are processed whole, and repeated rows each get the same result. Further columns pass through,
unless a result of the same name replaces them. An empty table gives an empty result.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns, named
from tillbook.llm import label_model
from tillbook.llm.frames import join_findings, apply_preserving_columns
from tillbook.llm.labelers import PII_TYPES, CANDIDATE_FEATURES
from tillbook.llm.spans import find_matches, replace_spans
from tillbook.workspace import materialize_table


@dataclass(frozen=True)
class SpanClassifier:
    """Labeling function `reliabilities` and logistic regression `weights` (intercept, votes, features) per PII type."""

    reliabilities: Mapping[str, Mapping[str, float]]
    weights: Mapping[str, list[float]]

    @property
    def probability(self) -> str:
        """SQL for the probability that a candidate is personal data."""
        weight_literals = {
            kind: ", ".join(f"{weight}D" for weight in weights)
            for kind, weights in self.weights.items()
        }
        weights_sql = _case_by_kind(
            {kind: f"array({literals})" for kind, literals in weight_literals.items()}
        )
        terms_sql = f"zip_with(concat(array(1), votes, traits), {weights_sql}, (feature, weight) -> feature * weight)"
        return (
            f"1 / (1 + exp(-aggregate({terms_sql}, 0D, (total, term) -> total + term)))"
        )


def apply_labeling_functions(docs: DataFrame) -> DataFrame:
    """Return each candidate span's `document`, `kind`, `start`, `end`, `votes`, features (`traits`) and `certain` flag."""
    matches = find_matches(
        docs, {name: pii_type.pattern for name, pii_type in PII_TYPES.items()}
    )
    return derive_columns(
        matches, digits="regexp_replace(value, '[^0-9]+', '')"
    ).select(
        "document",
        "kind",
        "start",
        "end",
        *named(
            votes=_case_by_kind(
                {
                    name: f"array({', '.join(pii_type.labelers.values())})"
                    for name, pii_type in PII_TYPES.items()
                }
            ),
            traits=f"array({', '.join(f'int({feature})' for feature in CANDIDATE_FEATURES.values())})",
            certain=_case_by_kind(
                {name: pii_type.certain for name, pii_type in PII_TYPES.items()}
            ),
        ),
    )


def train_classifier(candidates: DataFrame) -> SpanClassifier:
    """Fit a classifier on all `candidates`.

    Only distinct vote and feature patterns are collected to the driver, so memory use is bounded by the labeling
    functions and features, regardless of corpus size.
    """
    patterns = sorted(candidates.groupBy("kind", "votes", "traits").count().collect())
    reliabilities, weights = {}, {}
    for name, pii_type in PII_TYPES.items():
        type_patterns = [pattern for pattern in patterns if pattern.kind == name]
        counts = np.array([pattern["count"] for pattern in type_patterns], float)
        votes = np.array([pattern.votes for pattern in type_patterns]).reshape(
            len(type_patterns), len(pii_type.labelers)
        )
        features = np.array([pattern.traits for pattern in type_patterns]).reshape(
            len(type_patterns), len(CANDIDATE_FEATURES)
        )
        estimates = label_model.estimate_reliabilities(votes, counts)
        coefficients = label_model.fit_logistic(
            np.hstack([np.ones((len(type_patterns), 1)), votes, features]),
            label_model.compute_soft_labels(votes, estimates),
            counts,
            prior=np.concatenate(
                [
                    [0],
                    label_model.log_odds(estimates),
                    np.zeros(len(CANDIDATE_FEATURES)),
                ]
            ),
        )
        reliabilities[name], weights[name] = (
            dict(zip(pii_type.labelers, estimates.tolist())),
            coefficients.round(6).tolist(),
        )
    return SpanClassifier(reliabilities, weights)


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `personal_data`, an array of spans with `kind`, `start`, `end`, `certain` and `probability`.

    Spans are sorted by `PII_TYPES` order, then by start offset. Spans flagged `certain`, such as a card number with
    a valid checksum, are always reported. Others are reported if they score above `min_probability` and are not
    contained in a `certain` span. If `classifier` is omitted, one is trained on `docs`. Null text yields no spans.
    """
    candidates = materialize_table(apply_labeling_functions(docs))
    scored = derive_columns(
        candidates, probability=(classifier or train_classifier(candidates)).probability
    )
    covered_end_sql = (
        "max(if(certain, end, 0)) OVER (PARTITION BY document ORDER BY start)"
    )
    accepted = derive_columns(
        scored.filter(f"certain OR probability > {min_probability}"),
        covered=covered_end_sql,
    )
    rank_sql = f"array_position(array{tuple(PII_TYPES)}, kind)"
    ranked_span_sql = (
        f"struct({rank_sql}, struct(kind, start, end, certain, probability) AS span)"
    )
    findings = (
        accepted.filter("certain OR end > covered")
        .groupBy("document")
        .agg(*named(personal_data=f"sort_array(collect_list({ranked_span_sql})).span"))
    )
    return derive_columns(
        join_findings(docs, findings), personal_data="nvl(personal_data, array())"
    )


def redact(
    docs: DataFrame,
    replacement: str = "[redacted]",
    classifier: SpanClassifier | None = None,
) -> DataFrame:
    """The same documents, with the `replacement` in place of all personal data. Null texts stay null."""
    redacted_text = replace_spans("text", "personal_data", replacement)
    return apply_preserving_columns(
        docs,
        lambda df: derive_columns(
            find_personal_data(df, classifier), text=redacted_text
        ),
    )


def _case_by_kind(expressions: Mapping[str, str]) -> str:
    return (
        "CASE kind "
        + " ".join(f"WHEN '{kind}' THEN {value}" for kind, value in expressions.items())
        + " END"
    )
