"""Finding and removing customers in the JSON text of landed pages; all other text stays as it was sent."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator

_SPACE = re.compile(r"[ \t\n\r]*")
_ID = re.compile(r"[0-9]{1,19}")


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


_DECODER = json.JSONDecoder(parse_constant=_refuse)
# Objects as tuples of all their members, repeated names included; arrays are lists.
_MEMBERS = json.JSONDecoder(parse_constant=_refuse, object_pairs_hook=tuple)


def as_id(value: object) -> int | None:
    """An id sent as an integer or as text of digits."""
    if isinstance(value, str):
        return int(value) if _ID.fullmatch(value) else None
    return value if isinstance(value, int) and not isinstance(value, bool) else None


def _skip(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def _members(text: str, at: int) -> Iterator[tuple[str | None, int, int, int]]:
    """Name, begin, begin of the value, and end of each member of the valid object or array that begins at ``at``."""
    named = text[at] == "{"
    at = _skip(text, at + 1)
    while text[at] not in "}]":
        name, value = None, at
        if named:
            name, value = _DECODER.raw_decode(text, at)
            value = _skip(text, _skip(text, value) + 1)
        _, end = _DECODER.raw_decode(text, value)
        yield name, at, value, end
        at = _skip(text, end)
        if text[at] == ",":
            at = _skip(text, at + 1)


def _named(text: str, at: int, name: str, kind: str) -> Iterator[int]:
    """Where the values of the members called ``name`` begin that are objects or arrays, as ``kind`` says."""
    if text[at] == "{":
        yield from (value for n, _, value, _ in _members(text, at) if n == name and text[value] == kind)


def _found(text: str, entity: str) -> Iterator[tuple[int | None, int, int]]:
    """Customer id, and begin and container of what to remove, for every element of ``data`` that names a customer."""
    for data in _named(text, _skip(text, 0), "data", "["):
        for _, begin, value, _ in _members(text, data):
            if text[value] != "{":
                continue
            if entity == "customers":
                yield as_id(_DECODER.raw_decode(text, value)[0].get("id")), begin, data
            for customer in _named(text, value, "customer", "{") if entity == "orders" else ():
                yield as_id(_DECODER.raw_decode(text, customer)[0].get("id")), -1, customer


def _values(members: object, name: str, kind: type) -> Iterator:
    """The values called ``name`` among the members of an object, where they are of this kind."""
    return (v for n, v in members if n == name and isinstance(v, kind)) if isinstance(members, tuple) else iter(())


def customers_on_page(body: str | None, entity: str) -> list[int] | None:
    """Customer id of each element of ``data`` that has one; None when the body is no valid JSON."""
    try:
        page = _MEMBERS.decode(body or "")
    except (ValueError, RecursionError):
        return None
    named = [element for data in _values(page, "data", list) for element in data if isinstance(element, tuple)]
    if entity == "orders":
        named = [customer for order in named for customer in _values(order, "customer", tuple)]
    elif entity != "customers":
        return []
    ids = [as_id(dict(customer).get("id")) for customer in named]
    return [i for i in ids if i is not None]


def without_customers(body: str, entity: str, ids: Collection[int]) -> str:
    """The valid ``body`` without these customers: their elements on customer pages, their email on order pages."""
    removed: dict[int, set[int]] = {}
    for customer, begin, container in _found(body, entity):
        if customer in ids:
            emails = {b for n, b, _, _ in _members(body, container) if n == "email"} if begin < 0 else {begin}
            removed.setdefault(container, set()).update(emails)
    for container in sorted(removed, reverse=True):
        members = list(_members(body, container))
        kept = [body[begin:end] for _, begin, _, end in members if begin not in removed[container]]
        if len(kept) < len(members):
            body = body[:members[0][1]] + ",".join(kept) + body[members[-1][3]:]
    return body
