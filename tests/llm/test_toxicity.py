"""Tests for toxicity features on worked examples and for the model on held-out texts. The slurs are made up."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    labels,
    generate_text,
    with_conflicting_columns,
)
from tripcast.llm.toxicity import ToxicityModel, fit_toxicity_model
from tripcast.llm.toxicity_features import (
    FEATURE_NAMES,
    Lexicon,
    extract_toxicity_features,
)

SLURS = ("grobnak", "zwurpel", "quaxling")


def comment(n: int) -> str:
    """Generate a synthetic comment that is toxic when `n` is a multiple of four."""
    insult = (
        f"{SLURS[n % 3]}, {generate_text(n, 3)} {SLURS[n % 2]}" if n % 4 == 0 else ""
    )
    return f"{generate_text(n, 20 + n % 50)} {insult} {generate_text(-n, 10)}"


def test_features_match_hand_computed_values():
    lexicon = Lexicon(
        pa.array(["grobnak", "zwurp "]), np.array([[0.9, 0.5], [0.0, 0.0]])
    )
    texts = ["YOU are an 1d10t!!", "a Grooobnak, zwurpels", "you", "a grobnak", ""]

    features = extract_toxicity_features(
        pa.array(texts), lexicon, np.array([0, 0, 0, 1, 0])
    )

    direct_insult, lexicon_match, _, held_out, empty = (
        {k: v for k, v in zip(FEATURE_NAMES[1:], row[1:]) if v} for row in features
    )
    rate_features = (
        "insult_density",
        "second_person_rate",
        "capitals_rate",
        "obfuscation_rate",
        "obfuscated_hit_rate",
    )
    assert {direct_insult[name] for name in rate_features} == {0.25}
    assert direct_insult["exclamation_rate"] == direct_insult["punctuation_rate"] == 0.5
    assert (
        direct_insult["second_person_proximity"] == 0.75 / 3
        and "second_person_proximity" not in lexicon_match
    )
    assert (
        lexicon_match.items()
        >= {
            "strong_word_density": 1 / 3,
            "weak_stem_density": 1 / 3,
            "top_confidence": 0.9,
        }.items()
    )
    assert not held_out and not empty and features[-1, 0] == 0


def test_scores_held_out_obfuscated_and_edge_case_texts(spark, output):
    train_docs = with_conflicting_columns(
        documents(spark, ((n, comment(n)) for n in range(400))),
        "label",
        "fold",
        "features",
    )
    model = fit_toxicity_model(
        train_docs, labels(spark, ((n, int(n % 4 == 0)) for n in range(400)))
    )
    obfuscated = f"{generate_text(0, 40)} gr0bn4k Z.W.U.R.P.E.L!"
    texts = [
        *map(comment, range(400, 500)),
        obfuscated,
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, obfuscated)]), "score"
    )

    scores = collect_sorted_rows(model.score(docs), "doc_id", "score")

    assert all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [
        None,
        *range(0, 101, 4),
    ]
    model.save(spark, output)
    assert (
        collect_sorted_rows(
            ToxicityModel.load(spark, output).score(docs), "doc_id", "score"
        )
        == scores
    )


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0.0), ([(0, 1), (4, 1), (7, 1)], 1.0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, marks, expected):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))

    model = fit_toxicity_model(docs, labels(spark, marks))

    assert set(collect_sorted_rows(model.score(docs), "score")) == {(expected,)}
    assert model.score(docs.limit(0)).count() == 0
