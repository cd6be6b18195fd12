"""Infer a site's template as a union-free regular expression (based on Crescenzi, Mecca and Merialdo, 2001).

The first page shape is the initial wrapper, and each subsequent shape is aligned with it. Tokens present on only
one side become a repeated group if they duplicate their neighbours, and are marked optional otherwise.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np

SLOT, GROUP = "#", "()"
MAX_GROUP_TERMS = 4

# In a long sibling list, frequent terms of the same kind are treated as repeats without evidence from another shape.
LONG_LIST_TERMS = 128
MIN_SERIES_TERMS = 32


@dataclass(eq=False, slots=True)
class Term:
    """A wrapper node: an element, a text slot or a repeated group of terms.

    ``uses`` is keyed by the index of each shape that contains the term. For a slot, each value lists the
    indices of that shape's slots that were aligned with it.
    """

    label: str
    uses: dict[int, list[int]]
    children: list["Term"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0].partition(":")[0]

    @property
    def is_anonymous(self) -> bool:
        """Whether this is a generic container with no class in its label to distinguish it from its siblings."""
        return self.tag in ("article", "div", "td") and "." not in self.label

    def descendants(self) -> Iterator["Term"]:
        for child in self.children:
            yield child
            yield from child.descendants()

    def __str__(self) -> str:
        inner = " ".join(map(str, self.children))
        text = {SLOT: SLOT, GROUP: f"({inner})"}.get(
            self.label, f"<{self.label}>{inner}</>"
        )
        return text + ("", "?", "+", "*")[self.optional + 2 * self.repeated]


def infer_wrapper(shapes: Iterable[str]) -> Term:
    """Infer a single expression that matches all the shapes. At least one shape is required."""
    return reduce(
        _merge_terms,
        (_parse_shape(shape, shape_index) for shape_index, shape in enumerate(shapes)),
    )


def _parse_shape(shape: str, shape_index: int) -> Term:
    stack, slot_index = [Term("", {})], 0
    for token in shape.split():
        if token == SLOT:
            stack[-1].children.append(Term(SLOT, {shape_index: [slot_index]}))
            slot_index += 1
        elif token.startswith("<"):
            stack.append(Term(token[1:], {shape_index: []}))
        else:
            element = stack.pop()
            element.repeated, element.children = token.endswith("+"), _collapse_series(
                element.children
            )
            stack[-1].children.append(element)
    return stack[0].children[0]


def _merge_terms(ours: Term, theirs: Term) -> Term:
    """Generalize ``ours`` in place so that it also matches everything ``theirs`` matches."""
    for shape_index, slot_indices in theirs.uses.items():
        ours.uses.setdefault(shape_index, []).extend(slot_indices)
    ours.optional |= theirs.optional
    ours.repeated |= theirs.repeated
    if ours.children:
        regrouped = _wrap_known_groups(
            theirs.children, [term for term in ours.children if term.label == GROUP]
        )
        ours.children = _collapse_repeats(
            _align_terms(ours.children, regrouped), lambda term: term.optional
        )
    return ours


def _align_terms(ours: list[Term], theirs: list[Term]) -> list[Term]:
    """Merge the terms paired by the optimal sequence alignment and mark unmatched terms as optional."""
    if len(ours) == len(theirs) and all(
        _term_key(left) == _term_key(right) for left, right in zip(ours, theirs)
    ):
        return [_merge_terms(left, right) for left, right in zip(ours, theirs)]
    skip_masks = _compute_skip_masks(ours, theirs)
    merged, row, column = [], 0, 0
    while row < len(ours) or column < len(theirs):
        remaining = len(theirs) - column
        if row < len(ours) and skip_masks[row][0] >> remaining & 1:
            term, row = ours[row], row + 1
            term.optional = True
        elif row == len(ours) or skip_masks[row][1] >> remaining & 1:
            term, column = theirs[column], column + 1
            term.optional = True
        else:
            term = _merge_terms(ours[row], theirs[column])
            row = row + 1
            column = column + 1
        merged.append(term)
    return merged


def _compute_skip_masks(ours: list[Term], theirs: list[Term]) -> list[tuple[int, int]]:
    """Return two alignment traceback bitmasks for each term in ``ours``.

    The first marks where an optimal alignment can skip that term, and the second where it can skip the next term
    in ``theirs``. Bit n applies when n terms of ``theirs`` remain, so long alignments store only two bits per pair.
    """
    positions_by_key = defaultdict(lambda: defaultdict(list))
    for position, term in enumerate(reversed(theirs)):
        positions_by_key[_term_key(term)][_parent_child_labels(term)].append(position)
    candidates_by_key = {
        key: [
            (right_edges, np.array(positions))
            for right_edges, positions in positions_by_edges.items()
        ]
        for key, positions_by_edges in positions_by_key.items()
    }
    scores, skip_masks = np.zeros(len(theirs) + 1), []
    for term in reversed(ours):
        if _term_key(term) not in candidates_by_key:
            skip_masks.append((~0, 0))
            continue
        previous_scores = scores
        scores = scores.copy()
        left_edges = _parent_child_labels(term)
        for right_edges, positions in candidates_by_key[_term_key(term)]:
            scores[positions + 1] = (
                previous_scores[positions]
                + 0.1
                + _jaccard_similarity(left_edges, right_edges) ** 2
            )
        scores = np.maximum.accumulate(np.maximum(scores, previous_scores))
        skip_masks.append(
            (
                _to_bitmask(scores == previous_scores),
                _to_bitmask(scores[1:] == scores[:-1]) << 1,
            )
        )
    return skip_masks[::-1]


def _to_bitmask(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _collapse_series(terms: list[Term]) -> list[Term]:
    """Collapse runs of frequent terms in a long list. All other terms keep their position and label."""
    if len(terms) <= LONG_LIST_TERMS:
        return terms
    signatures = [
        (term.label, term.is_anonymous and _parent_child_labels(term)) for term in terms
    ]
    counts = Counter(signatures)
    frequent_terms = {
        term
        for term, signature in zip(terms, signatures)
        if counts[signature] >= MIN_SERIES_TERMS
    }
    return _collapse_repeats(terms, lambda term: term in frequent_terms)


def _collapse_repeats(
    terms: list[Term], is_collapsible: Callable[[Term], bool]
) -> list[Term]:
    """Merge two adjacent matching runs into a repeated group if either consists entirely of collapsible terms."""
    for size in range(1, MAX_GROUP_TERMS + 1):
        start = 0
        while start < len(terms):
            first, middle = _read_run(terms, start, size)
            second, stop = _read_run(terms, middle, size)
            can_collapse = any(
                all(map(is_collapsible, run))
                for run in (terms[start:middle], terms[middle:stop])
            )
            if (
                len(first) == len(second) == size
                and can_collapse
                and all(map(_are_similar, first, second))
            ):
                optional = all(term.optional for term in terms[start:stop])
                body = [_merge_terms(left, right) for left, right in zip(first, second)]
                terms[start:stop] = [_make_repeat_group(body, optional)]
                start = max(start - size, 0)
            else:
                start += 1
    return terms


def _read_run(terms: list[Term], start: int, size: int) -> tuple[list[Term], int]:
    """Return ``size`` terms from ``start``, or the children of a group at ``start``, and the exclusive end index."""
    if start < len(terms) and terms[start].label == GROUP:
        return terms[start].children, start + 1
    return terms[start : start + size], start + size


def _wrap_known_groups(terms: list[Term], groups: list[Term]) -> list[Term]:
    """Wrap each run of terms that matches a known group so that it can be aligned with that group."""
    for keys in dict.fromkeys(
        tuple(map(_term_key, group.children)) for group in groups
    ):
        for start in range(len(terms)):
            if tuple(map(_term_key, terms[start : start + len(keys)])) == keys:
                run = terms[start : start + len(keys)]
                terms[start : start + len(keys)] = [
                    _make_repeat_group(run, all(term.optional for term in run))
                ]
    return terms


def _make_repeat_group(body: list[Term], optional: bool) -> Term:
    group_uses = _empty_uses_by_shape(body)
    for term in body:
        term.optional = len(term.uses) < len(group_uses)
    group = body[0] if len(body) == 1 else Term(GROUP, group_uses, body)
    group.optional, group.repeated = optional, True
    return group


def _empty_uses_by_shape(terms: Iterable[Term]) -> dict[int, list[int]]:
    return {shape_index: [] for term in terms for shape_index in term.uses}


def _term_key(term: Term) -> str:
    return (
        f"({' '.join(map(_term_key, term.children))})"
        if term.label == GROUP
        else term.label
    )


def _parent_child_labels(term: Term) -> frozenset[tuple[str, str]]:
    return frozenset(
        (parent.label, child.label)
        for parent in (term, *term.descendants())
        for child in parent.children
    )


def _jaccard_similarity(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right) if left else 1.0


def _are_similar(left: Term, right: Term) -> bool:
    """Return whether two terms have the same key and, for anonymous containers, the same structure."""
    return _term_key(left) == _term_key(right) and (
        not left.is_anonymous
        or _parent_child_labels(left) == _parent_child_labels(right)
    )
