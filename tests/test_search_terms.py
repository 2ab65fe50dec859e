"""Search demand by term against a plain count."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pytest

from tessera.plans import searches
from tessera.sources import warehouse


def test_spellings_of_a_term():
    assert searches.search_term("ＬＵＭＯＲＡ面膜") == searches.search_term(" Lumora面膜\t") == "lumora面膜"
    assert searches.search_term("Straße  \n X") == "strasse x" and searches.search_term("猫粮!") != "猫粮"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_demand_matches_a_plain_count(spark, request, tables):
    folder = request.getfixturevalue(tables)
    spelled, accounts = defaultdict(Counter), defaultdict(set)
    for r in warehouse.searches(spark, folder).where("key_word is not null").collect():
        folded = unicodedata.normalize("NFKC", r.key_word).casefold()
        for blank in "\t\n\v\f\r":
            folded = folded.replace(blank, " ")
        term = " ".join(part for part in folded.split(" ") if part)
        if term:
            spelled[term][r.key_word] += 1
            accounts[term] |= {r.user_pin} - {None, "", "nobody"}
    want = {
        (t, sum(c.values()), len(accounts[t]), len(c), min(c, key=lambda w: (-c[w], w))) for t, c in spelled.items()
    }
    got = searches.search_term_demand(spark, folder).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert spark.sql("SELECT search_term('ＡＢ  c'), search_term(NULL)").first()[:] == ("ab c", None)
