"""Test the named entity reports against hand-computed results."""

from tests.support.tables import (
    article,
    entity_annotation_row,
    days,
    model_output,
    scored_result,
    parse_tagged_tokens,
)


def test_growth_is_relative_to_previous_calendar_week(check):
    names_by_week = {-1: ["A", "B"], 6: ["A", "A", "A", "B", "D", "C"], 20: ["A"]}
    rows = [
        scored_result(day + offset, None, name)
        for day, names in names_by_week.items()
        for offset, name in enumerate(names)
    ]
    expected = [
        (days(-1), 1, "A", 1, 0, 2.0),
        (days(-1), 2, "B", 1, 0, 2.0),
        (days(6), 1, "A", 3, 1, 2.0),
        (days(6), 2, "C", 1, 0, 2.0),
        (days(6), 3, "D", 1, 0, 2.0),
        (days(20), 1, "A", 1, 0, 2.0),
    ]
    check("trending_entities", expected, result_archive=rows * 2)


def test_candidate_requires_two_non_null_outlets_and_uses_most_frequent_type(check):
    articles = [
        article(1, "", source_domain="a"),
        article(2, "", source_domain="A"),
        article(3, "", source_domain=None, date_crawled=days(-3)),
    ]
    annotations = [
        entity_annotation_row(1, "Zed/PER Zed/PER Acme/ORG Solo/ORG"),
        entity_annotation_row(2, "Zed/ORG Acme/ORG Solo"),
        entity_annotation_row(3, "Zed/ORG Solo/ORG"),
        entity_annotation_row(4, "Zed/PER"),
    ]
    expected = [("Zed", "ORG", 0.5, 3, 2, days(-3))]
    tables = {
        "articles": articles * 2,
        "entity_annotations": annotations + annotations[:1],
    }
    check("unlisted_entity_candidates", expected, **tables)


def test_phrase_is_flagged_when_confirmed_in_under_half_of_annotated_articles(check):
    titles = ["Acme Acme Borl New Vask", "Acme Borl", "Acme", "Acme Borl"]
    annotations = [
        entity_annotation_row(0, "Acme/PER Borl/ORG"),
        entity_annotation_row(1, "acme/ORG"),
        entity_annotation_row(2, ""),
    ]
    articles = [article(i, title) for i, title in enumerate(titles)] * 2
    tables = {
        "articles": articles,
        "entity_annotations": annotations + [model_output(3)],
    }
    check("doubtful_gazetteer_phrases", [("Acme", "ORG", 3, 1, 1 / 3)], **tables)


def test_consensus_type_uses_vote_count_then_gazetteer_then_alphabetical_order(check):
    tagged_texts = ["Acme/B-PER Borl/B-LOC Zed/B-PER", "Zed/B-PER"]
    tables = {
        "articles": [
            article(1, "Acme Borl Zed New Vask"),
            article(2, "Zed", language="de"),
        ]
        * 2,
        "entity_annotations": [
            entity_annotation_row(1, "Acme/PER Zed/LOC Solo/ORG Solo/PER"),
            entity_annotation_row(2, "Zed/PER"),
        ]
        * 2,
        "token_annotations": [
            model_output(i, tokens=parse_tagged_tokens(text))
            for i, text in enumerate(tagged_texts, 1)
        ],
    }
    expected = [(1, "Acme", "PER", 3), (1, "Borl", "ORG", 2), (1, "Zed", "LOC", 2)]
    check("consensus_entities", expected, **tables)
