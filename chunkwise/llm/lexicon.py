"""A minimal acyclic transducer from words to numbers, kept in one file that is memory-mapped.

Words that end alike share the states of their endings. Every transition
carries the number of words that sort before those behind it, so the sum along
a word's path is the word's rank, and the rank leads to the word's output.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_PARTS = (("final", np.bool_), ("keys", np.int64), ("targets", np.int32), ("skips", np.int32),
          ("output_starts", np.int64), ("outputs", np.uint32))


def compile_lexicon(entries: dict[bytes, Sequence[int]]) -> bytes:
    """The file's content for words and their outputs."""
    words = sorted(entries)
    moves: list[dict[int, int]] = [{}]
    final = [False]
    known: dict[tuple, int] = {}
    path = [0]

    def settle(depth: int) -> None:
        """Replace states below ``depth`` on the path by equal ones seen before."""
        while len(path) > depth + 1:
            state = path.pop()
            same = known.setdefault((final[state], tuple(moves[state].items())), state)
            moves[path[-1]][next(reversed(moves[path[-1]]))] = same

    before = b""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
        settle(shared)
        for byte in word[shared:]:
            moves.append({})
            final.append(False)
            moves[path[-1]][byte] = len(moves) - 1
            path.append(len(moves) - 1)
        final[path[-1]] = True
        before = word
    settle(0)

    used = [0, *sorted(known.values())]
    number = {state: i for i, state in enumerate(used)}
    below: dict[int, int] = {}
    for state in [*known.values(), 0]:  # in the order they settled, so targets come first
        below[state] = final[state] + sum(below[t] for t in moves[state].values())
    keys, targets, skips = [], [], []
    for state in used:
        skip = int(final[state])
        for byte, target in moves[state].items():
            keys.append(number[state] << 8 | byte)
            targets.append(number[target])
            skips.append(skip)
            skip += below[target]
    lengths = [len(entries[w]) for w in words]
    outputs = [i for w in words for i in entries[w]]
    parts = [[final[s] for s in used], keys, targets, skips, np.concatenate([[0], np.cumsum(lengths)]), outputs]
    arrays = [np.asarray(p, kind) for p, (_, kind) in zip(parts, _PARTS)]
    return np.array([a.nbytes for a in arrays], np.int64).tobytes() + b"".join(a.tobytes() for a in arrays)


class Lexicon:
    """Looks up many words at once in a compiled file."""

    def __init__(self, path: str):
        content = np.memmap(path, np.uint8, "r")
        at = 8 * len(_PARTS)
        for size, (name, kind) in zip(content[:at].view(np.int64), _PARTS):
            part = content[at : at + size]
            setattr(self, name, part.view(kind))
            at += int(size)

    def ranks(self, words: Sequence[bytes]) -> np.ndarray:
        """Each word's rank among the entries, or -1."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(words), np.uint8)
        ranks, state = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        alive = np.arange(len(words)) if len(self.keys) else np.zeros(0, np.int64)
        found = np.full(len(words), -1)
        step = 0
        while len(alive):
            ended = lengths[alive] == step
            done = alive[ended]
            found[done] = np.where(self.final[state[done]], ranks[done], -1)
            alive = alive[~ended]
            key = state[alive] << 8 | text[starts[alive] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[at] == key
            alive, at = alive[hit], at[hit]
            state[alive] = self.targets[at]
            ranks[alive] += self.skips[at]
            step += 1
        return found

    def output(self, rank: int) -> np.ndarray:
        """The numbers stored for the entry of this rank."""
        return self.outputs[self.output_starts[rank] : self.output_starts[rank + 1]]
