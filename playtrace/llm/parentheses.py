"""An ordered tree encoded as balanced parentheses and searched with a range min-max tree.

Based on Navarro and Sadakane, "Fully Functional Static and Dynamic Succinct Trees" (2014). All
operations are vectorized over arrays of positions.
"""

import numpy as np


class BalancedParentheses:
    """A tree encoded by depth-first traversal, with ``(`` on entering a node and ``)`` on leaving it.

    Nodes are numbered in preorder and ``depths`` gives the depth of each; only node 0 has depth 0.
    The *excess* at a position is the number of unclosed parentheses just after it. The minimum and
    maximum excess are stored for each block of ``block`` positions, and for each node of a binary
    tree over the blocks, which uses a heap layout.
    """

    def __init__(self, depths: np.ndarray, block: int = 32):
        self.opens = 2 * np.arange(len(depths)) - depths
        self.bits = np.zeros(2 * len(depths), bool)
        self.bits[self.opens] = True
        self._excess = np.cumsum(np.where(self.bits, 1, -1))
        self._leaves_before = np.concatenate(
            [[0], np.cumsum(self.bits[:-1] & ~self.bits[1:])]
        )

        block_starts = np.arange(0, len(self.bits), block)
        self._block = block
        self._first_block = 1 << (len(block_starts) - 1).bit_length()
        self._lowest = self._heap(np.minimum, block_starts, len(self.bits))
        self._highest = self._heap(np.maximum, block_starts, -1)

    def find_close(self, open_positions: np.ndarray) -> np.ndarray:
        """Return the position of each matching closing parenthesis. The pair encloses the node's subtree."""
        return self._search_forward(open_positions, self._excess[open_positions] - 1)

    def find_enclosing_close(self, open_positions: np.ndarray) -> np.ndarray:
        """Return the closing position of each node's parent. The input must not include the root."""
        return self._search_forward(open_positions, self._excess[open_positions] - 2)

    def rank_open(self, positions: np.ndarray) -> np.ndarray:
        """Count the opening parentheses up to and including each position."""
        return (positions + 1 + self._excess[positions]) // 2

    def rank_leaf(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves, encoded as ``()``, that start before each position."""
        return self._leaves_before[positions]

    def _heap(
        self, reducer: np.ufunc, block_starts: np.ndarray, identity: int
    ) -> np.ndarray:
        levels = [np.full(self._first_block, identity)]
        levels[0][: len(block_starts)] = reducer.reduceat(self._excess, block_starts)
        while len(levels[-1]) > 1:
            levels.append(reducer(levels[-1][::2], levels[-1][1::2]))
        return np.concatenate([[identity], *reversed(levels)])

    def _search_forward(self, positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Find the next position with the target excess, which must exist."""
        matches = self._scan_block(positions, targets)
        unmatched = matches < 0
        blocks = self._next_block(
            positions[unmatched] // self._block, targets[unmatched]
        )
        matches[unmatched] = self._scan_block(blocks * self._block, targets[unmatched])
        return matches

    def _scan_block(self, positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
        matches = np.full(len(positions), -1)
        pending = np.arange(len(positions))
        while len(pending):
            is_match = self._excess[positions] == targets[pending]
            matches[pending[is_match]] = positions[is_match]
            should_advance = ~is_match & ((positions + 1) % self._block != 0)
            pending = pending[should_advance]
            positions = positions[should_advance] + 1
        return matches

    def _next_block(self, blocks: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Find the next block that contains the target excess.

        The excess changes in steps of one, so a range contains every value from its minimum to its maximum.
        """

        def has_target(nodes: np.ndarray) -> np.ndarray:
            return (self._lowest[nodes] <= targets) & (targets <= self._highest[nodes])

        nodes = blocks + self._first_block
        while (should_ascend := (nodes % 2 == 1) | ~has_target(nodes | 1)).any():
            nodes = np.where(should_ascend, nodes // 2, nodes)
        nodes = nodes + 1
        while (should_descend := nodes < self._first_block).any():
            left = np.where(should_descend, 2 * nodes, nodes)
            nodes = np.where(has_target(left), left, left + 1)
        return nodes - self._first_block
