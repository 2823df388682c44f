"""Tests for the outlet reports against hand-computed results."""

from tests.support.tables import MIDNIGHT, article, days, hours, scored_result


def test_outlet_tone_uses_only_headlines_with_entities(check):
    titles = ["Acme wins", "Acme best", "Borl loses", "Borl wins loses", "all wins"]
    articles = [
        article(i, title, source_domain=None) for i, title in enumerate(titles)
    ] * 2
    expected = [(None, 5, 4, 2, 1, 0.25), ("news.example", 1, 0, 0, 0, None)]
    check("outlet_tone_profile", expected, articles=[*articles, article(9, None)])


def test_crawl_delay_percentiles_exclude_null_and_future_publish_dates(check):
    articles = [article(i, "", date_publish=hours(23 - 24 * i)) for i in range(-1, 10)]
    articles += [article(20, "", date_publish=None, source_domain="")] * 2
    expected = [("news.example", 11, 0, 1, 4, 8, 9), ("", 1, 1, 0, None, None, None)]
    check("outlet_crawl_delay", expected, articles=articles)


def test_slant_requires_two_articles_from_outlet_and_two_from_other_outlets(check):
    scores = {"a": [1.0, 0.5], "b": [0.0, -0.5], "c": [-1.0], None: [1.0, 0.75]}
    rows = [
        scored_result(0, score, source_domain=domain)
        for domain, values in scores.items()
        for score in values
    ]
    rows += [
        scored_result(day, 0.5, "Borl", source_domain=domain)
        for day, domain in enumerate("aab")
    ]
    expected = [
        ("Acme", "a", 2, 0.75, 3, -0.5, 1.25),
        ("Acme", "b", 2, -0.25, 3, 1 / 6, -5 / 12),
    ]
    check("outlet_brand_slant", expected, result_archive=rows)


def test_brand_and_its_only_outlet_get_equal_effects(check):
    # With one observation each, both effects converge to the solution of e = (0.5 - e) / 6.
    rows = [
        scored_result(0, 0.75, "Acme", source_domain="a"),
        scored_result(0, -0.25, "Borl", source_domain="b"),
        scored_result(0, -1.0, "Acme", source_domain=None),
    ]
    expected = [("Acme", 1, 0.75, 0.25 + 1 / 14), ("Borl", 1, -0.25, 0.25 - 1 / 14)]
    check("outlet_adjusted_brand_tone", expected, result_archive=rows * 2)


def test_syndication_requires_two_outlets_and_breaks_ties_by_lowest_id(check):
    articles = [
        *[article(3, "ACME wins!", source_domain="a", date_publish=MIDNIGHT)] * 2,
        article(2, "Acme - wins", source_domain="b", date_publish=None, language="de"),
        article(1, "acme wins", source_domain="a"),
        article(4, "acme wins", source_domain=None, date_publish=hours(-9)),
        *(article(key, "Alone", source_domain="a") for key in (5, 6)),
        *(article(key, "?", source_domain=str(key)) for key in (7, 8)),
    ]
    check(
        "headline_syndication",
        [("acme wins", 2, 3, MIDNIGHT, hours(8), "b")],
        articles=articles,
    )


def test_revision_is_compared_with_previous_fetch(check):
    fetches = [
        (9, -1, "A wins"),
        (1, 0, "A wins"),
        (2, 0, None),
        (3, 0, "A WINS"),
        (4, 1, "A loses"),
    ]
    articles = [
        article(key, title, url="u", date_crawled=days(day))
        for key, day, title in fetches
    ]
    expected = [
        (3, "u", 1, "A wins", "A WINS", "positive", "positive", False),
        (4, "u", 3, "A WINS", "A loses", "positive", "negative", True),
    ]
    check("headline_revision_tone", expected, articles=articles * 2)
