"""Test that linking names to phrases does not miss any candidate match."""

from hypothesis import given
from hypothesis import strategies as st

from tests.support.brute_force import is_one_edit_apart
from tests.support.inspection import tuples
from tests.support.tables import create_df
from tonewire.operators.linking import link_names

SPELLINGS = st.sets(st.text("aAb𝒵", max_size=7), min_size=60, max_size=80)


def find_best_match(name: str, phrases: set[str]) -> tuple[str, str | None]:
    predicates = {
        "exact": lambda phrase: phrase == name,
        "case": lambda phrase: phrase.lower() == name.lower(),
        "near": lambda phrase: len(name) >= 5
        and is_one_edit_apart(phrase.lower(), name.lower()),
    }
    for match_type, predicate in predicates.items():
        if any(map(predicate, phrases)):
            return match_type, min(filter(predicate, phrases))
    return "none", None


@given(names=SPELLINGS, phrases=SPELLINGS)
def test_link_names_matches_brute_force(spark, names, phrases):
    linked = link_names(
        create_df(spark, [(name,) for name in names], "name string"),
        create_df(spark, [(phrase,) for phrase in phrases], "phrase string"),
    )
    assert sorted(tuples(linked)) == [
        (name, *find_best_match(name, phrases)) for name in sorted(names)
    ]
