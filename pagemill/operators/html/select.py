"""Column expressions that select elements of a page and read their text.

They work on the columns ``nodes`` and ``texts`` of ``page_nodes``. Elements come in document order, so the descendants of
one are the slice behind it, and its text nodes are a slice of ``texts``.

Selectors have types, ``*``, ``#id``, ``.class``, ``[attr]``, ``[attr=v]``, ``[attr^=v]`` and ``[attr*=v]``, joined by a space
(descendant) or ``>`` (child). Inside an element, its descendants are returned; their ancestors may lie outside it.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

_STEP = re.compile(r"(\s*>\s*|\s+|^)((?:[\w*#.-]|\[[^\]]*\])+)")
_TEST = re.compile(r"""([#.]?)([\w*-]+)|\[([\w-]+)(?:([*^]?=)["']?([^"'\]]+)["']?)?\]""")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _test(compound: str, node: Column) -> Column:
    """Whether ``node`` has the type, id, classes and attributes of one part of a selector."""
    if _TEST.sub("", compound):
        raise ValueError(f"unsupported selector {compound!r}")
    test = node["pos"] > 0
    for kind, name, attribute, how, value in _TEST.findall(compound):
        actual = node["attrs"][attribute or "id"]
        if how == "^=":
            test &= actual.startswith(value)
        elif how == "*=":
            test &= actual.contains(value)
        elif attribute:
            test &= actual == value if how else actual.isNotNull()
        elif kind:
            test &= actual == name if kind == "#" else node["classes"].contains(f" {name} ")
        elif name != "*":
            test &= node["tag"] == name.lower()
    return test


def elements(inside: Column | None = None, itself: bool = False) -> Column:
    """All elements of the page, or the descendants of one element (after the element ``itself``, if wanted)."""
    if inside is None:
        return F.col("nodes")
    first = 1 if itself else 2
    return let(inside, lambda el: F.slice("nodes", el["pos"] + first, el["last"] - el["pos"] + (2 - first)))


def select(selector: str, inside: Column | None = None) -> Column:
    """The elements that match ``selector``, in document order."""
    steps = [(joint.strip(), compound) for joint, compound in _STEP.findall(selector.strip())]
    if not steps or _STEP.sub("", selector.strip()):
        raise ValueError(f"unsupported selector {selector!r}")
    return _select(steps, inside)


def _select(steps: list[tuple[str, str]], inside: Column | None) -> Column:
    begin = len(steps) - 1  # parts joined by ">" are tested by stepping up from child to parent
    while steps[begin][0]:
        begin -= 1

    def matches(node: Column, outer: Column | None) -> Column:
        test = _test(steps[-1][1], node)
        for _, compound in reversed(steps[begin:-1]):
            node = parent(node)
            test &= _test(compound, node)
        if outer is not None:
            test &= F.exists(outer, lambda el: (el["pos"] < node["pos"]) & (node["pos"] <= el["last"]))
        return test

    if begin == 0:
        return F.filter(elements(inside), lambda node: matches(node, None))
    return let(_select(steps[:begin], None), lambda outer: F.filter(elements(inside), lambda node: matches(node, outer)))


def first(selector: str, inside: Column | None = None) -> Column:
    """The first element that matches ``selector``, or NULL."""
    return F.get(select(selector, inside), F.lit(0))


def parent(element: Column) -> Column:
    """The element around ``element``."""
    return F.get("nodes", element["parent"])


def strip(text: Column) -> Column:
    """``text`` without white space at its ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strings(element: Column) -> Column:
    """The text nodes of an element and its descendants."""
    return let(element, lambda el: F.slice("texts", el["text_at"] + 1, el["text_count"]))


def trimmed_text(element: Column) -> Column:
    """Text nodes joined unchanged, then white space removed at the ends; NULL for no element."""
    return strip(F.array_join(strings(element), ""))


def compact_text(element: Column) -> Column:
    """Each text node stripped, then joined with nothing between."""
    return F.array_join(F.transform(strings(element), strip), "")


def spaced_text(element: Column) -> Column:
    """Each text node stripped, empty ones dropped, joined with single spaces."""
    return F.array_join(F.array_remove(F.transform(strings(element), strip), ""), " ")
