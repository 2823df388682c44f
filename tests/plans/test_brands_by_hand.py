"""Test the brand reports against hand-computed results."""

import datetime as dt

from tests.support.tables import DAY, article, days, hours, scored_result, stored_result

MONDAY = days(-1)


def test_daily_tone_deduplicates_rows_and_ignores_invalid_labels_and_scores(check):
    malformed_entries = [
        ["Acme", "ORG", "positivenegative"],
        ["Acme", "ORG", "negative"],
        ["Vask", "LOC", ""],
    ]
    rows = [stored_result("One", "Acme")] * 2 + [
        stored_result(
            "Two", score=50.0, predicted_entity_and_sentiment=malformed_entries
        ),
        stored_result("Three", "Acme", score=None, date_publish=hours(24)),
    ]
    expected = [("Acme", DAY, 2, 1, 0, 0, 0.5), ("Acme", days(1), 1, 1, 0, 0, None)]
    check("brand_daily_tone", expected, result_archive=rows)


def test_rolling_windows_use_calendar_days_and_weight_articles_equally(check):
    rows = [
        scored_result(0, 1.0),
        scored_result(0, 0.5),
        scored_result(6, 0.0),
        scored_result(7, -1.0),
        scored_result(28, 0.25),
    ]
    expected = [
        ("Acme", days(0), 2, 0.75, 2, 0.75, None),
        ("Acme", days(6), 3, 0.5, 3, 0.5, days(0)),
        ("Acme", days(7), 2, -0.5, 4, 0.125, days(6)),
        ("Acme", days(28), 1, 0.25, 3, -0.25, days(7)),
    ]
    check(
        "brand_rolling_tone",
        expected,
        result_archive=rows + rows[:1] + [scored_result(9, 7.0)],
    )


def test_tone_shock_requires_five_articles_in_preceding_28_days(check):
    baseline_rows = [
        scored_result(0, score, text=str(i))
        for i, score in enumerate([-0.25, -0.25, 0.0, 0.25, 0.25])
    ]
    zero_variance_rows = [scored_result(day, 0.5, "Borl") for day in range(7)]
    expected = [("Acme", days(28), 1, -0.75, 5, 0.0, 0.25, -3.0, True)]
    rows = (
        baseline_rows
        + zero_variance_rows
        + [scored_result(28, -0.75), scored_result(29, 1.0)]
    )
    check("brand_tone_shocks", expected, result_archive=rows)


def test_tied_or_empty_day_ends_negative_streak(check):
    scores_by_day = {
        0: [-0.25],
        1: [-0.25, -0.5, 1.0],
        2: [-1.0, 0.25],
        3: [-0.5],
        5: [-1.0],
        6: [-0.5, 0.0],
    }
    rows = [
        scored_result(day, score)
        for day, day_scores in scores_by_day.items()
        for score in day_scores
    ]
    expected = [
        ("Acme", days(0), days(1), 2, 4, 0.0),
        ("Acme", days(5), days(6), 2, 3, -0.5),
    ]
    check("brand_negative_streaks", expected, result_archive=rows)


def test_headlines_rank_by_most_extreme_score_with_text_tiebreak(check):
    pairs = [
        ("d", 0.25),
        ("d", 1.0),
        ("b", 0.5),
        ("a", 0.5),
        ("C", 0.5),
        ("d", -0.5),
        ("e", 0.0),
    ]
    expected = [
        ("Acme", "best", 1, "d", 1.0),
        ("Acme", "best", 2, "C", 0.5),
        ("Acme", "best", 3, "a", 0.5),
        ("Acme", "worst", 1, "d", -0.5),
    ]
    rows = [scored_result(0, score, text=text) for text, score in pairs]
    check("brand_extreme_headlines", expected, result_archive=rows)


def test_tone_drivers_count_once_per_article_and_are_limited_to_top_five(check):
    lexicon = [
        ("a", 1.0),
        ("b", -2.0),
        ("c", 0.5),
        ("d", -0.5),
        ("e", 0.5),
        ("f", 0.5),
        ("z", 0.0),
    ]
    rows = [stored_result("A a b c d e f z", "Acme")] * 2 + [
        stored_result("a", "Acme", score=None)
    ]
    top_drivers = [
        ("a", 2, 2.0),
        ("b", 1, -2.0),
        ("c", 1, 0.5),
        ("d", 1, -0.5),
        ("e", 1, 0.5),
    ]
    expected = [("Acme", rank, *driver) for rank, driver in enumerate(top_drivers, 1)]
    check("brand_tone_drivers", expected, result_archive=rows, lexicon=lexicon)


def test_weekly_share_of_voice_merges_brand_aliases(check):
    articles = [article(1, "Acme Corp is Acme, not Borl")] * 2 + [
        article(2, "Acme", date_crawled=MONDAY),
        article(3, "Borl", date_crawled=days(-2)),
        article(4, "Borl", language="de"),
    ]
    expected = [
        (MONDAY, 1, "A", "food", 2, 2 / 3),
        (MONDAY, 2, "B", "food", 1, 1 / 3),
        (days(-8), 2, "B", "food", 1, 1.0),
    ]
    brands = [(1, "A", "food"), (2, "B", "food")]
    check("sector_share_of_voice", expected, articles=articles, brands=brands)


def test_article_counts_once_per_owner_group_despite_ownership_cycle(check):
    brands = [
        (1, "A", None, 3),
        (2, "B", None, 3),
        (3, "C", None, 2),
        (4, "D", None, 99),
    ]
    rows = [
        scored_result(0, 1.0, "Acme", "Acme Corp", "Borl"),
        scored_result(0, -0.5, "Borl"),
        scored_result(0, 9.0),
    ]
    expected = [
        (1, "A", 1, 1, 1, 1.0),
        (2, "B", 3, 2, 2, 0.25),
        (3, "C", 3, 0, 2, 0.25),
        (4, "D", 1, 0, 0, None),
    ]
    check("owner_group_tone", expected, result_archive=rows, brands=brands)


def test_tone_cube_weights_by_mention_and_distinguishes_null_outlet_from_total(check):
    entries = [["Acme", "ORG", ""], ["Vask", "LOC", ""], [None, "PER", ""]]
    rows = [
        scored_result(0, 1.0, "Acme", "Acme", source_domain=None),
        scored_result(
            0, -0.5, source_domain=None, predicted_entity_and_sentiment=entries
        ),
    ]
    totals = [(0, "ORG", 3, 2, 0.5), (0, "LOC", 1, 1, -0.5), (4, None, 4, 2, 0.25)]
    expected = [
        (
            level + grouping_bits,
            entity_type,
            None,
            None if grouping_bits % 2 else dt.date(2022, 4, 1),
            *metrics,
        )
        for level, entity_type, *metrics in totals
        for grouping_bits in range(4)
    ]
    check("tone_cube", expected, result_archive=rows * 2)
