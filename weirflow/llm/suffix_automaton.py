"""A suffix automaton over passages from multiple documents that tracks the first document containing each substring."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Per-state lists of transitions, suffix links, longest substring lengths and smallest containing document ids."""

    moves: list[dict[int, int]]
    links: list[int]
    lengths: list[int]
    first_docs: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, Sequence[int]]]) -> SuffixAutomaton:
        """Build an automaton from ``(doc_id, words)`` pairs in ascending id order. Words are non-negative integers."""
        transitions, links, lengths, first_docs = automaton = cls([{}], [-1], [0], [0])
        last = 0
        for passage_number, (doc_id, words) in enumerate(passages, 1):
            # A negative separator prevents matches from crossing passage boundaries.
            for word in (*words, -passage_number):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                first_docs.append(doc_id)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = links[state]
                if state >= 0:
                    target = transitions[state][word]
                    is_continuous = lengths[target] == lengths[state] + 1
                    links[last] = (
                        target
                        if is_continuous
                        else automaton._split(state, word, target)
                    )
        return automaton

    def _split(self, state: int, word: int, target: int) -> int:
        """Clone ``target`` into a new state for its shorter substrings, which have gained an end position."""
        transitions, links, lengths, first_docs = self
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        first_docs.append(first_docs[target])
        links[target] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = links[state]
        return clone

    def matching_statistics(
        self, words: Iterable[int], before_doc: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among documents with ids below ``before_doc``."""
        transitions, links, lengths, first_docs = self
        state = length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and first_docs[target] < before_doc:
                    state = target
                    length += 1
                    break
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            yield length

    def matched_spans(
        self, words: Iterable[int], before_doc: int, min_words: int
    ) -> list[list[int]]:
        """Return maximal ``[start, stop]`` ranges (stop exclusive) covered by matches of at least ``min_words``."""
        spans: list[list[int]] = []
        for stop, length in enumerate(self.matching_statistics(words, before_doc), 1):
            if length >= min_words:
                if spans and stop - length <= spans[-1][1]:
                    spans[-1][1] = stop
                else:
                    spans.append([stop - length, stop])
        return spans
