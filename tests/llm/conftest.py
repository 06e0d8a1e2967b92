"""Small tables that the tests build, with odd rows: nulls, blanks, repeated rows, long texts, a clashing column."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no", "ra", "si", "tu", "ve") for b in ("lan", "mor", "nit", "pes", "rud", "sol", "tak", "vin")]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, n long"


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


@pytest.fixture(scope="session")
def docs(spark):
    base = prose(1, 100)
    changed = base[:50] + ["other"] + base[51:]
    texts = {
        1: " ".join(prose(2, 80)), 2: " ".join(base), 3: " ".join(changed), 4: " ".join(base), 5: None, 6: "", 7: " \n\t ", 8: "one",
        9: "one", 10: " ".join(prose(3, 30_000)), 11: "ÉCOLE école ΣΊΣΥΦΟΣ   x  y\n\n z", 12: "### 123 ###",
        # Made-up personal data for the test.
        13: "Write to a.b@mail.example.com, c@d.org_e@f.net or 10.0.0.255 not 10.0.0.256; +1 (555) 555-0100; 4111 1111 1111 1111 or 4111111111111112",
        14: "Released Under the MIT License. Licensed under CC BY-NC 4.0 <|endoftext|> don't",
    }
    rows = [(i, t, "xx" if i % 2 else None, "src", 0, 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
