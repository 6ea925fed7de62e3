"""Copies of benchmark items, word for word; all texts are made up for the tests."""

from kestrel.llm.decontamination import benchmark_leaks


def test_literal_copies_leak(spark):
    items = {1: "Compute 12 * 7 + 3 * 9 - 4 * 2.", 2: "What is the capital of France?", 3: "Name three primes", 4: "Où est née Élodie Öztürk, et quand ?", 5: "", 6: None}
    docs = {i: f"Before it. {t} After it." for i, t in items.items() if t} | {10 + i: f"so {t.upper()} yes" for i, t in items.items() if t}
    docs |= {20 + i: f"so {t.lower()} yes" for i, t in items.items() if t} | {30: "Name three large primes", 31: "Compute 5 * 1 + 8 * 8 - 3 * 6.", 32: None, 33: ""}
    leaks = benchmark_leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                            spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in leaks.collect()) == [(k + i, i) for k in (0, 10, 20) for i in range(1, 5)]
