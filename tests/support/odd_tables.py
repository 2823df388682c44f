"""Small tables of edge-case rows, randomly generated from a fixed seed.

All data is synthetic, and much of it is deliberately malformed. Names, outlets and dates have low
cardinality, so ties, streaks and duplicate headlines are common.
"""

import datetime as dt
import math
import random

from tests.support.tables import (
    annotation,
    article,
    days,
    hours,
    model_output,
    stored_result,
)
from tonewire.functions.tone import CLASSES

# Phrases that nest, overlap, differ only in case, or contain punctuation or non-BMP characters.
PHRASES = [
    ("Acme", "ORG", 1, None),
    ("ACME", "ORG", 1, days(-400)),
    ("Acme Corp", "ORG", 2, days(-1)),
    ("Corp Bank", "ORG", 3, days(-26)),
    ("Borl & Sons", "ORG", 4, days(-25)),
    ("Borl Ltd.", "ORG", 4, None),
    ("O'Drun", "PER", None, None),
    ("K. Drun", "PER", None, days(-3)),
    ("Zürsk", "LOC", 5, None),
    ("Ｚed", "ORG", 6, None),
    ("𝒵ed", "ORG", 99, None),
    ("wins", "MISC", None, days(0)),
]
# Covers a chain, a path into a cycle, a self-reference and a missing parent.
PARENT_BRAND_IDS = {1: 2, 2: 3, 3: 4, 4: 2, 5: 5, 6: 77, 7: None, 8: 1}
WEIGHTS = {
    "wins": 2.0,
    "best": 0.5,
    "loses": -2.0,
    "weak": -1.0,
    "flat": 0.0,
    "deal": None,
}
EDGE_CASE_WEIGHTS = {
    "Soars": 3.0,
    "all-time": 1.0,
    "so so": -1.0,
    "it's": 1.0,
    "süß": 1.5,
}

NAMES = [phrase[0] for phrase in PHRASES] + [
    "acme corp",
    "Acme Carp",
    "Corp Bnk",
    "Newco",
    "",
]
WORDS = [
    *NAMES,
    *WEIGHTS,
    *EDGE_CASE_WEIGHTS,
    "WINS",
    "SÜß",
    "Zu\u0308rsk",
    "Acme2",
    "東京",
    "½",
    "🙂",
]
SEPARATORS = [" "] * 8 + ["  ", ". ", "!\n", "-", "_", "\u00a0", " &amp; ", ""]
OUTLETS = ["a.example", "A.EXAMPLE", "b.example", "c.example", "", None]
TYPES = ["ORG", "ORG", "ORG", "PER", "LOC", "org", None]
TAGS = [
    "O",
    "O",
    "B-ORG",
    "I-ORG",
    "B-PER",
    "I-PER",
    "I-LOC",
    "B-",
    "b-ORG",
    "ORG",
    None,
]
LABELS = [*CLASSES * 4, "positivenegative", "Positive", "", None]
PROBABILITY_STRINGS = [
    "0.5",
    "0.125",
    "3.39E-4",
    "1",
    "0",
    ".75",
    "NaN",
    "n/a",
    "0,41",
    "-1",
    "1.5",
    "",
    None,
]
SCORES = [-1.0, -0.75, -0.5, -0.5, -0.25, 0.0, 0.25, 0.5, 1.0, 55.0, math.nan, None]
TITLES = [
    None,
    "",
    " ",
    "?!",
    "Acme wins",
    "acme, WINS!",
    "go " * 511 + "Acme Corp loses " * 3,
]
N_ARTICLES = 200


class _RandomDataGenerator(random.Random):
    """Generates random values and rows for the test tables."""

    def several(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def or_null(self, value: object) -> object:
        return None if self.random() < 0.12 else value

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
        )
        return self.sample(with_duplicates, len(with_duplicates))

    def some_ids(self) -> list[int]:
        return self.sample(range(N_ARTICLES + 10), N_ARTICLES - 20)

    def text(self, max_words: int = 8) -> str:
        return "".join(
            self.several(
                lambda: self.choice(WORDS) + self.choice(SEPARATORS), max_words
            )
        )

    def title(self) -> str | None:
        return self.choice(TITLES) if self.random() < 0.2 else self.text()

    def instant(self) -> dt.datetime:
        if self.random() < 0.04:
            return dt.datetime(1969, 12, 31, 23, 59, 59, 999_999, dt.UTC)
        return hours(3 * self.randint(-70, 10) - self.choice([0, 0, 0, 24 * 55]))

    def article(self, article_id: int) -> dict:
        return article(
            article_id,
            self.title(),
            url=self.or_null(f"https://news.example/{self.randrange(70)}"),
            maintext=self.or_null(self.text(self.choice([0, 20, 20, 20, 700]))),
            source_domain=self.choice(OUTLETS),
            date_publish=self.or_null(self.instant()),
            date_crawled=days(self.choice([0, 0, -1, -10, -20])),
            language=self.choice(["en"] * 6 + ["de"]),
        )

    def chunks(self) -> list | None:
        def make_chunk() -> dict:
            chunk = annotation(
                self.or_null(self.choice(NAMES)), entity=self.choice(TYPES)
            )
            return self.damaged(chunk)

        return self.or_null(self.several(make_chunk, 4))

    def classes(self) -> list | None:
        def make_sentence_annotation() -> dict:
            probabilities = {name: self.choice(PROBABILITY_STRINGS) for name in CLASSES}
            return self.damaged(annotation(self.choice(LABELS), **probabilities))

        return self.or_null(self.several(make_sentence_annotation, 3))

    def damaged(self, original: dict) -> dict | None:
        malformed_variants = [
            None,
            original | {"metadata": None},
            original | {"metadata": {}},
        ]
        return self.choice(malformed_variants) if self.random() < 0.15 else original

    def tokens(self) -> list | None:
        def make_token() -> dict:
            word = self.or_null(self.choice(NAMES))
            return self.or_null({"word": word, "tag": self.choice(TAGS)})

        return self.or_null(self.several(make_token, 7))

    def entry(self) -> list | None:
        full_entry = [
            self.or_null(self.choice(NAMES)),
            self.choice(TYPES),
            self.choice(LABELS),
        ]
        return self.or_null(full_entry[: self.choice([3] * 9 + [0, 1, 2])])

    def result(self) -> dict:
        return stored_result(
            self.title() or "",
            source_domain=self.choice(OUTLETS),
            date_publish=self.instant(),
            neutral=self.choice([0.25] * 6 + [25.0, math.nan, None]),
            score=self.choice(SCORES),
            predicted_entity_and_sentiment=self.several(self.entry, 5),
        )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)

    def make_annotation_rows(column: str, factory) -> list[dict]:
        timestamps = (hours(12 * rng.randint(2, 7)) for _ in range(N_ARTICLES))
        rows = zip(rng.some_ids(), timestamps)
        return rng.with_copies(
            [
                model_output(key, annotated_at=ts, **{column: factory()})
                for key, ts in rows
            ]
        )

    return {
        "articles": rng.with_copies([rng.article(key) for key in range(N_ARTICLES)]),
        "entity_annotations": make_annotation_rows("ner_chunk", rng.chunks),
        "token_annotations": make_annotation_rows("tokens", rng.tokens),
        "sentiment_annotations": make_annotation_rows("class", rng.classes),
        "result_archive": rng.with_copies(
            [rng.result() for _ in range(3 * N_ARTICLES)]
        ),
        "labeled_headlines": [
            (key, rng.title(), rng.choice(LABELS), rng.randrange(5))
            for key in rng.some_ids()
        ],
        "tagged_headlines": [
            (key, rng.tokens(), rng.randrange(5)) for key in rng.some_ids()
        ],
        "gazetteer": PHRASES,
        "brands": [
            (key, f"Brand {key}", [None, "banks", "banks", "ships"][key % 4], parent_id)
            for key, parent_id in PARENT_BRAND_IDS.items()
        ],
        "lexicon": list((WEIGHTS | EDGE_CASE_WEIGHTS).items()),
        "token_vectors": [
            (token, [rng.uniform(-1, 1) for _ in range(16)])
            for token in (
                "Acme",
                "Corp",
                "Bank",
                "Borl",
                "Drun",
                "wins",
                "loses",
                "weak",
                "東京",
            )
        ],
    }
