"""A suffix automaton for finding repeated n-grams in a set of word sequences."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class RepeatAutomaton:
    """Accepts word n-grams that occur at least twice in the given ``(words, frequency)`` pairs.

    The automaton is built online in linear time (Blumer et al., 1985). Each state represents the
    n-grams that share a set of end positions, so the size of that set decides whether it is pruned.
    """

    def __init__(self, passages: Iterable[tuple[Sequence[bytes], int]]):
        self._moves: list[dict[bytes, int] | None] = [{}]
        self._links, self._lengths, counts = [-1], [0], {}
        for words, frequency in passages:
            state = 0
            for word in words:
                state = self._extend(state, word)
                counts[state] = counts.get(state, 0) + frequency
        self._keep_repeated([counts.get(state, 0) for state in range(len(self._moves))])

    def matching_statistics(self, words: Iterable[bytes]) -> list[int]:
        """Return the length of the longest accepted n-gram ending at each word."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        state, length, match_lengths = 0, 0, []
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            match_lengths.append(length)
        return match_lengths

    def _extend(self, last_state: int, word: bytes) -> int:
        transitions = self._moves
        suffix_links = self._links
        if word in transitions[last_state]:
            return self._split(last_state, word)
        new_state, state = len(transitions), last_state
        transitions.append({})
        suffix_links.append(0)
        self._lengths.append(self._lengths[last_state] + 1)
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = suffix_links[state]
        if state >= 0:
            suffix_links[new_state] = self._split(state, word)
        return new_state

    def _split(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning if needed."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = suffix_links[state]
        return clone

    def _keep_repeated(self, counts: list[int]) -> None:
        for state in sorted(
            range(1, len(counts)), key=self._lengths.__getitem__, reverse=True
        ):
            counts[self._links[state]] += counts[state]
        for state, transitions in enumerate(self._moves):
            if state and counts[state] < 2:
                self._moves[state] = None
            else:
                self._moves[state] = {
                    word: target
                    for word, target in transitions.items()
                    if counts[target] > 1
                }
