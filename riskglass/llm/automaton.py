"""Build a suffix automaton over a shard of passages and compute matching statistics against it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

# Per state: transitions, suffix link, length of the longest string, and the smallest id of a
# document containing the state's strings. Stored as plain lists so any process can unpickle them.
Automaton = tuple[list[dict], list[int], list[int], list[int]]


def build_automaton(passages: Iterable[tuple[int, Sequence[int]]]) -> Automaton:
    """Build a word-level suffix automaton from ``(doc_id, words)`` passages."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    min_doc_ids = [0]

    def add_state(state_transitions: dict, link: int, length: int, doc_id: int) -> int:
        transitions.append(state_transitions)
        suffix_links.append(link)
        max_lengths.append(length)
        min_doc_ids.append(doc_id)
        return len(transitions) - 1

    last = 0
    # Sort so that a string's first occurrence has the smallest id. None terminates each passage.
    for doc_id, words in sorted(passages):
        for word in (*words, None):
            state = last
            last = add_state({}, 0, max_lengths[last] + 1, doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = transitions[state][word]
            if max_lengths[target] == max_lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = add_state(
                transitions[target].copy(),
                suffix_links[target],
                max_lengths[state] + 1,
                min_doc_ids[target],
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = suffix_links[state]
    return transitions, suffix_links, max_lengths, min_doc_ids


def find_maximal_matches(
    automaton: Automaton, words: Sequence[int], doc_id: int, min_words: int
) -> Iterator[tuple[int, int]]:
    """Yield the maximal spans [start, end) of ``words`` that occur in a document with a smaller id.

    ``match_length`` is the matching statistic: the length of the longest such span ending at the
    current position.
    """
    transitions, suffix_links, max_lengths, min_doc_ids = automaton
    state = match_length = 0
    for position, word in enumerate(words):
        target = transitions[state].get(word)
        if target is None or min_doc_ids[target] >= doc_id:
            if match_length >= min_words:
                yield position - match_length, position
            while (state := suffix_links[state]) >= 0:
                target = transitions[state].get(word)
                if target is not None and min_doc_ids[target] < doc_id:
                    match_length = max_lengths[state]
                    break
            else:
                state = match_length = 0
                continue
        state, match_length = target, match_length + 1
    if match_length >= min_words:
        yield len(words) - match_length, len(words)
