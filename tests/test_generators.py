"""Generators called from SQL text."""

from kestrel.plans.street_jobs import STREET_COUNTS_SQL, streets_of, user_generator_sql

from .compare import assert_same


def test_streets_of_an_address():
    cases = {"800 BLOCK OF MILL ST": ["MILL ST"], "MILL ST / OAK AV": ["MILL ST", "OAK AV"], " / OAK AV /": ["OAK AV"], "BLOCK OF A": ["BLOCK OF A"], None: []}
    assert {a: [s for (s,) in streets_of(a)] for a in cases} == cases


def test_incidents_per_street(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(user_generator_sql(spark, folder), folder, STREET_COUNTS_SQL)


def test_another_generator_and_query(spark, sf0001):
    def letters(text):
        yield from ((c, i) for i, c in enumerate(text or ""))

    got = user_generator_sql(spark, sf0001, letters, "letters", "letter string, place int", "SELECT * FROM VALUES ('ab') t(x), LATERAL letters(x)")
    assert sorted(map(tuple, got.collect())) == [("ab", "a", 0), ("ab", "b", 1)]
