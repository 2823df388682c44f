"""Executor-side gazetteer matching: one Aho-Corasick pass over each text in an Arrow batch."""

import re
from collections.abc import Iterable

import ahocorasick
import pyarrow as pa

from tonewire.operators.shipping import register_pickle_by_value

# A phrase match as (start, exclusive end, index).
Hit = tuple[int, int, int]


def build_automaton(phrases: list[str]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each phrase to (row index, length)."""
    automaton = ahocorasick.Automaton()
    for row_index, phrase in enumerate(phrases):
        automaton.add_word(phrase, (row_index, len(phrase)))
    automaton.make_automaton()
    return automaton


def _select_leftmost_longest(hits: Iterable[Hit]) -> list[Hit]:
    """Select non-overlapping hits. Input hits with the same start must be ordered shortest first."""
    selected, previous_end = [], 0
    for hit in sorted({hit[0]: hit for hit in hits}.values()):
        if hit[0] >= previous_end:
            selected.append(hit)
            previous_end = hit[1]
    return selected


def _find_whole_token_hits(
    automaton: ahocorasick.Automaton, token: re.Pattern, text: str
) -> list[Hit]:
    hits, match_token = [], token.match
    for last_char_index, (row_index, length) in automaton.iter(text):
        start = last_char_index + 1 - length
        end = last_char_index + 1
        if not (
            match_token(text, end, end + 1)
            or (start and match_token(text, start - 1, start))
        ):
            hits.append((start, end, row_index))
    return hits


def _find_token_spans(
    token: re.Pattern, text: str, hits: list[Hit]
) -> list[tuple[int, int]]:
    spans, token_count, previous_end = [], 0, 0
    for start, end, _ in hits:
        first_token = token_count + len(token.findall(text, previous_end, start))
        token_count = first_token + len(token.findall(text, start, end))
        previous_end = end
        spans.append((first_token, token_count - 1))
    return spans


def choose_batch(first_tokens: pa.ListArray, last_tokens: pa.ListArray) -> pa.ListArray:
    """Return the indices of the leftmost-longest spans in each sorted list of token spans."""
    selected_indices = []
    for starts, ends in zip(first_tokens.to_pylist(), last_tokens.to_pylist()):
        hits = (
            (first, last + 1, index)
            for index, (first, last) in enumerate(zip(starts, ends))
        )
        selected_indices.append(
            [index for _, _, index in _select_leftmost_longest(hits)]
        )
    return pa.array(selected_indices, pa.list_(pa.int32()))


def search_batch(
    texts: pa.Array,
    automaton: ahocorasick.Automaton,
    dictionary: pa.StructArray,
    token: re.Pattern,
    spans: bool,
) -> pa.ListArray:
    """Return the matching dictionary rows for each text, with token spans if ``spans`` is true."""
    row_indices, token_spans, offsets = [], [], [0]
    for text in texts.to_numpy(zero_copy_only=False):
        if text and len(automaton):
            hits = _select_leftmost_longest(
                _find_whole_token_hits(automaton, token, text)
            )
            row_indices += [hit[2] for hit in hits]
            if spans:
                token_spans += _find_token_spans(token, text, hits)
        offsets.append(len(row_indices))

    matched_rows = dictionary.take(pa.array(row_indices, pa.int32()))
    fields = dict(zip(matched_rows.type.names, matched_rows.flatten()))
    if spans:
        fields["first_token"] = pa.array(
            [first for first, _ in token_spans], pa.int32()
        )
        fields["last_token"] = pa.array([last for _, last in token_spans], pa.int32())
    matches = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matches)


register_pickle_by_value(__name__)
