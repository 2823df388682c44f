"""Tests for the headline, body and model output jobs against hand-computed results."""

from tests.support.inspection import collect_records, tuples
from tests.support.tables import (
    DAY,
    GAZETTEER,
    LEXICON,
    annotation,
    article,
    sentiment_annotation_row,
    days,
    model_output,
)
from tonewire.plans.daily.backlog import finish_annotation_backlog
from tonewire.sources.tables import read_validated_table

ACME = [annotation("Acme", entity="ORG")]
INCOMPLETE_TABLES = {
    "articles": [
        *[article(1, "Acme wins")] * 2,
        article(2, None),
        article(3, "Borl loses"),
        article(4, "Borl loses"),
        article(5, "Acme"),
        article(6, "Acme", language="de"),
        article(7, "Borl"),
    ],
    "entity_annotations": [
        *[model_output(2, ner_chunk=None)] * 2,
        model_output(3, ner_chunk=[]),
        *[model_output(key, ner_chunk=ACME) for key in (4, 5, 5)],
        model_output(99, ner_chunk=None),
    ],
    "sentiment_annotations": [
        sentiment_annotation_row(4),
        *(sentiment_annotation_row(key, annotation(None)) for key in (5, 7)),
    ],
}


def test_backlog_treats_empty_chunk_list_as_complete_without_sentiment(check):
    expected = [
        (1, DAY, True, False),
        (2, DAY, True, False),
        (4, DAY, False, True),
        (7, DAY, True, False),
    ]
    check("annotation_backlog", expected, **INCOMPLETE_TABLES)


def test_backlog_backfill_replaces_only_incomplete_rows(spark, make_data, output):
    data_dir = make_data(gazetteer=GAZETTEER, lexicon=LEXICON, **INCOMPLETE_TABLES)
    assert tuples(finish_annotation_backlog(spark, data_dir, output=output)) == [
        (1, [["Acme", "ORG"]], "positive", 0.5, 0.25, 0.25),
        (2, [], None, None, None, None),
        (4, None, "negative", 0.25, 0.25, 0.5),
        (7, [["Borl", "ORG"]], None, None, None, None),
    ]
    rerun_dir = f"{output}-again"
    assert finish_annotation_backlog(
        spark, data_dir, annotations=output, output=rerun_dir
    ).isEmpty()

    for table, new_ids in (
        ("entity_annotations", [1, 2, 7]),
        ("sentiment_annotations", [1, 4]),
    ):
        original_rows, backfilled_rows, rerun_rows = (
            collect_records(read_validated_table(spark, directory, table), "article_id")
            for directory in (data_dir, output, rerun_dir)
        )
        assert [
            row["article_id"] for row in backfilled_rows if row not in original_rows
        ] == new_ids
        assert [r for r in backfilled_rows if r in original_rows] == [
            r for r in original_rows if r["article_id"] not in new_ids
        ]
        assert rerun_rows == backfilled_rows


def test_tokenizer_uses_code_point_offsets_and_splits_on_combining_marks(check):
    articles = [article(1, "🙂 Cafés_x2")] * 2 + [article(2, None), article(3, "?!")]
    expected = [(1, 0, "Cafe", 2, 5), (1, 1, "s", 7, 7), (1, 2, "x2", 9, 10)]
    check("tokenize_headlines", expected, articles=articles)


def test_adjacent_entities_get_begin_tags_and_max_tokens_truncates_entities(check):
    titles = ["Acme Acme Corp", "Borl and Acme Corp", None]
    expected = [
        (0, ["Acme", "Acme", "Corp"], ["B-ORG", "B-ORG", "I-ORG"], False),
        (1, ["Borl", "and", "Acme"], ["B-ORG", "O", "B-ORG"], True),
        (2, [], [], False),
    ]
    articles = [article(i, title, language="de") for i, title in enumerate(titles)] * 2
    check("tag_tokens_from_gazetteer", expected, {"max_tokens": 3}, articles=articles)


def test_invalid_probabilities_become_null_independently(check):
    sentences = [
        annotation("positive", positive="7.5E-1", neutral="NaN", negative="0"),
        annotation(None, positive="0,41", neutral="1", negative="1.5"),
        annotation("negative"),
    ]
    expected = [
        (1, 0, "positive", 0.75, None, 0.0, 0.75, "positivenegative"),
        (1, 1, None, None, 1.0, None, None, "positivenegative"),
        (1, 2, "negative", None, None, None, None, "positivenegative"),
    ]
    rows = [sentiment_annotation_row(1, *sentences)] * 2 + [sentiment_annotation_row(2)]
    check("extract_class_scores", expected, sentiment_annotations=rows)


def test_mentions_exceed_token_limit_from_position_512(check):
    body = "x Borl " + "x " * 509 + "Acme Acme"
    articles = [article(1, "Acme Corp and Borl", maintext=body)] * 2 + [
        article(2, "Acme")
    ]
    expected = [(1, "Acme", "ORG", 2, 511, 1, False), (1, "Borl", "ORG", 1, 1, 0, True)]
    check("body_entity_mentions", expected, articles=articles)


def test_sentence_boundary_requires_trailing_space_or_newline(check):
    body = "Acme wins as Acme.Best!\nBorl loses. Acme loses to New. Vask"
    expected = [(1, "Acme", 2, 1 / 6, "positive"), (1, "Borl", 1, -0.25, "negative")]
    check(
        "sentence_entity_sentiment",
        expected,
        articles=[article(1, None, maintext=body)] * 2,
    )


def test_run_summary_counts_duplicates_and_keeps_days_without_results(check):
    titles = ["Acme wins Borl", "Acme wins Borl", "Borl loses", "nobody wins"]
    articles = [article(key, title) for key, title in zip((1, 1, 2, 3), titles)]
    articles.append(article(4, None, date_crawled=days(-1)))
    expected = [
        (DAY, 4, 3, 5, 2, 0, 1, 0.25 / 3, 0.75),
        (days(-1), 1, 0, 0, 0, 0, 0, None, 0.0),
    ]
    check("daily_run_summary", expected, articles=articles)
