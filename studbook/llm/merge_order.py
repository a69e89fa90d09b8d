"""Checks for which pieces of a SentencePiece BPE vocabulary can be adjacent in an encoding.

The tokenizer starts from characters and repeatedly merges the adjacent pair that forms the
highest-scoring piece, taking the leftmost on ties. A segmentation matches its output if and only
if every piece, and every pair of adjacent pieces, is unchanged when encoded in isolation.
"""

from collections.abc import Mapping
from itertools import pairwise
from math import inf

from studbook.llm.tasks import Memo

# An intermediate merge state of a piece: (first symbol, last symbol, score of the next merge).
Step = tuple[str, str, float]


class MergeOrder:
    """Cached adjacency checks for BPE pieces.

    ``allows[left, right]`` is true if ``right`` can follow ``left``. Use an empty ``left`` for the
    start of the sequence.
    """

    def __init__(self, scores: Mapping[str, float]):
        self.scores = scores
        self.steps, self.allows = Memo(self._steps), Memo(self._stay_apart)

    def _steps(self, piece: str) -> list[Step]:
        """Return the merge steps that build the piece from characters, or ``[]`` if unreachable."""
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            pair_scores = [
                self.scores.get(left + right, -inf) for left, right in pairwise(symbols)
            ]
            best_score = max(pair_scores)
            if best_score == -inf:
                return []
            steps.append((symbols[0], symbols[-1], best_score))
            index = pair_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*steps, (piece, piece, -inf)]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether both pieces are fully merged before any merge crosses their boundary."""
        left, right = pair
        left_steps = self.steps[left]
        right_steps = self.steps[right]
        if not (left and left_steps and right_steps):
            return bool(left_steps and right_steps)
        i = j = 0
        while True:
            (_, left_suffix, left_score), (right_prefix, _, right_score) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = self.scores.get(left_suffix + right_prefix, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                j += 1
            elif left_score > -inf:
                i += 1
            else:
                return True
