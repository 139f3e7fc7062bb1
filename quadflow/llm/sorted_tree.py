"""An ordered set backed by an AVL tree, for best-fit lookups in logarithmic time."""

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: "_Node | None"
    key: Any
    right: "_Node | None"
    height: int


class SortedTree:
    """A height-balanced binary search tree of comparable keys."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The number of nodes on the longest path from the root to a leaf."""
        return _height(self._root)

    def add(self, key: Any) -> None:
        """Insert a key."""
        self._root = _insert(self._root, key)

    def pop_at_least(self, lower_bound: Any) -> Any | None:
        """Remove and return the smallest key that is at least `lower_bound`, or return None if there is no such key."""
        key, self._root = _pop_at_least(self._root, lower_bound)
        return key


def _insert(node: _Node | None, key: Any) -> _Node:
    if node is None:
        return _join(None, key, None)
    if key < node.key:
        return _balance(_insert(node.left, key), node.key, node.right)
    return _balance(node.left, node.key, _insert(node.right, key))


def _pop_at_least(
    node: _Node | None, lower_bound: Any
) -> tuple[Any | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < lower_bound:
        popped_key, right = _pop_at_least(node.right, lower_bound)
        return popped_key, _balance(node.left, node.key, right)
    popped_key, left = _pop_at_least(node.left, lower_bound)
    if popped_key is not None:
        return popped_key, _balance(left, node.key, node.right)
    successor, right = _pop_at_least(node.right, lower_bound)
    return node.key, left if successor is None else _balance(left, successor, right)


def _balance(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    if _height(left) > _height(right) + 1:
        if _height(left.left) >= _height(inner := left.right):
            return _join(left.left, left.key, _join(inner, key, right))
        return _join(
            _join(left.left, left.key, inner.left),
            inner.key,
            _join(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        if _height(right.right) >= _height(inner := right.left):
            return _join(_join(left, key, inner), right.key, right.right)
        return _join(
            _join(left, key, inner.left),
            inner.key,
            _join(inner.right, right.key, right.right),
        )
    return _join(left, key, right)


def _join(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
