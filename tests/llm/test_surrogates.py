"""Surrogates where few are free; all secrets and people are made up for the tests."""

import re

from kestrel.llm.pii_surrogates import GIVEN_NAMES, entities, replaced


def test_surrogates_where_few_are_free():
    for text in ("Password: ____________", "Key:\n------------"):
        assert replaced(text, b"k") == (text, [])
    people = [" ".join(f"{name} Testova." for name in names) for names in GIVEN_NAMES]
    short = " ".join(f"Mr. {a}{b}." for a in "AEIOU" for b in "aeiou")
    for text in ("Mr. 王伟", "Mr. דוד כהן", "Mrs. Øø", *people, short):
        found = entities(text)
        pairs = {(a, b) for a, b in zip(re.findall(r"\w+", text), re.findall(r"\w+", replaced(text, b"k")[0]), strict=True) if a in found}
        new = {b for _, b in pairs}
        assert len(pairs) == len(found) == len(new) > 0 and not new & found.keys()
