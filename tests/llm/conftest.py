"""Helpers for corpus tests: small tables built by the test, and plain word splitting."""

from __future__ import annotations

import re

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts; ids count from 0."""

    def build(texts, lang="en", source="web"):
        rows = [(i, t, lang, source, len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS).repartition(3)

    return build


@pytest.fixture(scope="session")
def split_words():
    """Words between ASCII white space, with A-Z as a-z if asked for."""

    def split(text, lower=False):
        text = text or ""
        if lower:
            text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        return re.findall(r"[^\x20\x09-\x0D]+", text)

    return split
