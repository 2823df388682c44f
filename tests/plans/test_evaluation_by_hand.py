"""Test the model evaluation reports against hand-computed results."""

import math

from tests.support.tables import (
    annotation,
    article,
    entity_annotation_row,
    sentiment_annotation_row,
    days,
    model_output,
    scored_result,
    parse_tagged_tokens,
)


def tags(article_id: int, text: str) -> dict:
    return model_output(article_id, tokens=parse_tagged_tokens(text))


def test_entity_agreement_compares_distinct_entities_where_both_models_ran(check):
    tables = {
        "entity_annotations": [
            entity_annotation_row(1, "A/ORG A/ORG B/ORG C"),
            entity_annotation_row(2, ""),
            entity_annotation_row(3, "D/LOC"),
        ]
        * 2,
        "token_annotations": [
            tags(1, "A/I-ORG B/I-PER"),
            tags(2, "E/B-ORG"),
            model_output(3),
        ],
    }
    check(
        "entity_model_agreement",
        [("ORG", 1, 1, 1, 1 / 3), ("PER", 0, 0, 1, 0.0)],
        **tables
    )


def test_sentiment_agreement_uses_first_label_verbatim(check):
    titles = ["wins", None, "wins", "loses", "wins"]
    labels = ["positive", "positive", "positive", "Odd", None]
    tables = {
        "articles": [article(i, title) for i, title in enumerate(titles)] * 2,
        "sentiment_annotations": [
            sentiment_annotation_row(i, annotation(label), annotation("neutral"))
            for i, label in enumerate(labels)
        ],
    }
    expected = [
        ("positive", "positive", 2, 2 / 3),
        ("positive", "neutral", 1, 1 / 3),
        ("Odd", "negative", 1, 1.0),
    ]
    check("sentiment_model_agreement", expected, **tables)


def test_missing_prediction_is_false_negative_and_absent_class_has_null_metrics(check):
    labels = ["positive", "positive", "negative", "mixed"]
    tables = {
        "labeled_headlines": [(i, "", label, i) for i, label in enumerate(labels)],
        "sentiment_annotations": [
            sentiment_annotation_row(i, annotation("positive")) for i in (0, 0, 2, 3)
        ],
    }
    expected = [
        ("positive", 2, 2, 1, 0.5, 0.5, 0.5),
        ("neutral", 0, 0, 0, None, None, None),
        ("negative", 1, 0, 0, None, 0.0, 0.0),
    ]
    check("evaluate_sentiment_model", expected, **tables)


def test_entity_evaluation_requires_exact_span_and_type_match(check):
    gold_tokens = parse_tagged_tokens("a/B-ORG b/I-ORG c/B-PER d/B-ORG")
    tables = {
        "tagged_headlines": [(1, gold_tokens, 3), (2, gold_tokens, 0)],
        "token_annotations": [tags(1, "a/B-ORG b c/B-ORG other/B-ORG")] * 2,
    }
    expected = [("ORG", 2, 3, 1, 1 / 3, 0.5, 0.4), ("PER", 1, 0, 0, None, 0.0, 0.0)]
    check("evaluate_entity_model", expected, **tables)


def test_calibration_puts_probability_one_in_last_bin_and_skips_invalid_values_per_class(
    check,
):
    tables = {
        "labeled_headlines": [
            (1, "", "positive", 0),
            (2, "", "neutral", 1),
            (3, "", "neutral", 1),
        ],
        "sentiment_annotations": [
            *[
                sentiment_annotation_row(
                    1, annotation(None, positive="1", neutral="n/a")
                )
            ]
            * 2,
            sentiment_annotation_row(
                2, annotation(None, positive="0.9", neutral="0.1")
            ),
        ],
    }
    expected = [("positive", 9, 2, 0.95, 0.5, 0.405), ("neutral", 1, 1, 0.1, 1.0, 0.81)]
    check("sentiment_calibration", expected, **tables)


def test_drift_counts_duplicates_only_in_baseline(check):
    confident_prediction = annotation(None, positive="1", negative="0")
    tables = {
        "result_archive": [scored_result(0, -1.0)] * 2 + [scored_result(0, 50.0)],
        "sentiment_annotations": [
            *(
                sentiment_annotation_row(article_id, confident_prediction)
                for article_id in (1, 1, 2)
            ),
            sentiment_annotation_row(3),
        ],
    }
    # Two bins differ, each with proportions of 3/12 versus 1/12.
    check("sentiment_score_drift", [(days(1), 2, 1.0, math.log(3) / 3)], **tables)


def test_high_smoothing_favors_prior_and_ties_select_lowest_smoothing(check):
    fold_examples = [
        ("up", "positive"),
        ("Up", "positive"),
        ("down", "negative"),
        ("down", "mixed"),
    ]
    labeled = [
        (i, text, label, i // 4) for i, (text, label) in enumerate(fold_examples * 2)
    ]
    # For "down", negative scores (1 + alpha) / (3 + 6 * alpha) and positive alpha / (3 + 3 * alpha).
    outcomes = [(0.1, 3, True), (1.0, 3, False), (10.0, 2, False)]
    expected = [
        (alpha, i, 3, n_correct, n_correct / 3, is_best)
        for alpha, n_correct, is_best in outcomes
        for i in (0, 1)
    ]
    check("tune_sentiment_classifier", expected, labeled_headlines=labeled)


def test_sentiment_models_are_compared_on_the_held_out_fold(check):
    labeled = [
        (1, "best", "positive", 0),
        (2, "loses", "negative", 0),
        (3, "wins", "neutral", 1),
    ]
    expected = [
        ("lexicon", "positive", 1, 1, 1, 1.0, 1.0, 1.0),
        ("lexicon", "neutral", 0, 0, 0, None, None, None),
        ("lexicon", "negative", 1, 1, 1, 1.0, 1.0, 1.0),
        ("weighted_lexicon", "positive", 1, 0, 0, None, 0.0, 0.0),
        ("weighted_lexicon", "neutral", 0, 1, 0, 0.0, None, 0.0),
        ("weighted_lexicon", "negative", 1, 1, 1, 1.0, 1.0, 1.0),
    ]
    check("compare_sentiment_models", expected, labeled_headlines=labeled)


def test_trained_tagger_finds_held_out_entities_missing_from_gazetteer(check):
    headline = parse_tagged_tokens("Acme/B-ORG hires Mira/B-PER Holt/I-PER today")
    tagged = [(i, headline, 1 + i % 4) for i in range(20)]
    tagged += [
        (20, headline, 0),
        (21, parse_tagged_tokens("Acme/B-ORG hires today/B-MISC"), 0),
    ]
    expected = [
        ("gazetteer", "ORG", 2, 2, 2, 1.0, 1.0, 1.0),
        ("gazetteer", "PER", 1, 0, 0, None, 0.0, 0.0),
        ("gazetteer", "MISC", 1, 0, 0, None, 0.0, 0.0),
        ("trained_tagger", "ORG", 2, 2, 2, 1.0, 1.0, 1.0),
        ("trained_tagger", "PER", 1, 1, 1, 1.0, 1.0, 1.0),
        ("trained_tagger", "MISC", 1, 0, 0, None, 0.0, 0.0),
    ]
    check("compare_entity_models", expected, tagged_headlines=tagged)
