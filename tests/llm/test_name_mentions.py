"""Names that return in parts.  All persons here are made up for the test."""

from __future__ import annotations

import pytest

from linkrank.llm import surrogates


@pytest.mark.parametrize("name", ["Peter Schmidt", "Jennifer Smith", "Wei Zhang"])
def test_common_given_names_are_known(name):
    changed, n = surrogates._rewritten(f"We met {name} there.", b"key")
    assert n == 1 and name not in changed


def test_parts_of_a_name_change_like_the_whole():
    text = "Ms Miller came. Anna Miller, or Anna, met Hans Millerson; the miller left. Miller's hat stayed."
    changed, n = surrogates._rewritten(text, b"key")
    given, family = surrogates.surrogate("person", "Anna Miller", b"key").split(" ")
    other = surrogates.surrogate("person", "Hans Millerson", b"key")
    assert changed == f"Ms {family} came. {given} {family}, or {given}, met {other}; the miller left. {family}'s hat stayed."
    assert n == 5


def test_texts_without_persons_keep_their_words():
    for text in ("", "Anna left and Peter came", "Miller and Smith"):
        assert surrogates._rewritten(text, b"key") == (text, 0)
