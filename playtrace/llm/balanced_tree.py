"""An immutable AVL tree of distinct keys. ``None`` is the empty tree."""

from typing import Any, NamedTuple


class Tree(NamedTuple):
    left: "Tree | None"
    key: Any
    right: "Tree | None"
    height: int


def ceiling(tree: Tree | None, bound: Any) -> Any:
    """Return the smallest key greater than or equal to ``bound``, or ``None`` if there is none."""
    candidate = None
    while tree:
        candidate, tree = (
            (candidate, tree.right) if tree.key < bound else (tree.key, tree.left)
        )
    return candidate


def insert(tree: Tree | None, key: Any) -> Tree:
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, insert(tree.right, key))


def remove(tree: Tree, key: Any) -> Tree | None:
    """Return a tree with ``key`` removed. The key must be present."""
    if key < tree.key:
        return _rebalance(remove(tree.left, key), tree.key, tree.right)
    if key > tree.key:
        return _rebalance(tree.left, tree.key, remove(tree.right, key))
    if tree.right is None:
        return tree.left
    successor = ceiling(tree.right, key)
    return _rebalance(tree.left, successor, remove(tree.right, successor))


def _height(tree: Tree | None) -> int:
    return tree.height if tree else 0


def _make_node(left: Tree | None, key: Any, right: Tree | None) -> Tree:
    return Tree(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: Tree | None, key: Any, right: Tree | None) -> Tree:
    """Build a balanced tree from a key and two subtrees whose heights differ by at most two."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, key, right)
