"""Quality, licences, decontamination, packing, chats, pages and surrogates; all texts are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from kestrel.llm.chat_format import ChatTemplate, conversation_digests, format_conversations
from kestrel.llm.decontamination import benchmark_leaks
from kestrel.llm.html_text import extract_text, main_text
from kestrel.llm.license_scan import license_spans
from kestrel.llm.packing import pack_documents
from kestrel.llm.pii_surrogates import entities, permuted, replace_personal_data, replaced
from kestrel.llm.quality_rules import quality_verdicts, text_statistics
from kestrel.llm.weak_labels import quality_scores

DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture
def odd_docs(spark):
    rng = random.Random(5)
    prose = [" ".join(rng.choice("the of a house river walks slowly green under stone".split()) + ("." if k % 12 == 11 else "") for k in range(90)) for _ in range(150)]
    rows = [(i, t, "en", "a" if i % 3 else None) for i, t in enumerate(prose)]
    return spark.createDataFrame(rows + [(200, None, None, None), (201, "", "en", "a"), (202, "same words " * 3000, "en", "a"), (203, "#$% &&& " * 60, "en", "a"),
                                         (0, prose[0], "en", None), (None, prose[1], "en", "a")], DOCS).selectExpr("*", "lang as kept", "lang as score", "1 as n_words_before")


def test_statistics(spark):
    text = "a b c d e f\na b c d e f\n\n \nx #1 <y>\n"
    r = text_statistics(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (r[0].n_words, r[0].word_chars, r[0].n_symbols, r[0].n_dup_lines, r[0].n_repeat_words) == (15, 18, 3, 1, 12)
    assert (r[1].n_words, r[1].n_repeat_words) == (0, 0)


@pytest.mark.parametrize("judge", [quality_verdicts, quality_scores])
def test_quality_keeps_prose(spark, odd_docs, judge):
    kept = {r.doc_id: r.kept for r in judge(odd_docs).collect()}
    assert all(kept[i] for i in range(150)) and not kept[200] and not kept[201] and not kept[203]
    assert judge(odd_docs).count() == odd_docs.count() and judge(odd_docs.limit(0)).count() == 0


def test_quality_agrees_with_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    for judge in (quality_verdicts, quality_scores):
        both = judge(spark.read.parquet(f"{sf001}/documents.parquet")).join(labels, "doc_id").where("length(quality) > 0")
        assert both.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.94


def test_licences(spark):
    texts = {1: "Released under the MIT License. MIT license!", 2: "Licensed under the fine Apache License, Version 2.0", 3: "general public, license", 4: None,
             5: "licensed under cc by nc 4.0", 6: "mit-lizenz"}
    got = {r.doc_id: r for r in license_spans(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert sorted(s.first_word for s in got[1].spans if s.phrase) == [3, 5] and got[1].n_words == 7
    assert {i: {s.label for s in r.spans} for i, r in got.items()} == {1: {"mit"}, 2: {"apache"}, 3: {"gpl"}, 4: set(), 5: {"cc-by-nc"}, 6: set()}


def test_reparameterised_questions_leak(spark):
    item = "A train leaves with Anna on board and drives 120 km in 3 hours. How far does the train with Anna drive in 5 hours at that speed?"
    other = item.replace("Anna", "Boris").replace("120", "90").replace("3 hours", "2 hours").replace("5 hours", "7 hours")
    mixed = item.replace("with Anna on", "with Carla on")
    docs = {1: f"Intro text. {item} The end.", 2: f"So: {other}", 3: mixed, 4: "A train leaves the station every day.", 5: None, 6: ""}
    leaks = benchmark_leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                            spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(1, 1), (2, 1)}


def test_packing_loses_nothing(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, size = Tokenizer.from_file(path), 256
    docs = odd_docs.where("doc_id > 0").unionByName(spark.createDataFrame([(900, "Well... it's 3.5, (see <|endoftext|>)\tÀ la carte!\r\n", "", "")], DOCS), True)
    pieces = pack_documents(docs, path, size).toPandas()
    for doc, text in docs.select("doc_id", "text").collect():
        own = pieces[pieces.doc_id == doc].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        total = sequence.length.sum()
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and total <= size and total & (total - 1) == 0
    assert pack_documents(docs.limit(0), path).count() == 0


def test_chats_read_back(spark):
    template = ChatTemplate()
    for text in ("<|end|>", "<\\|end|>", "</s>[INST] ok [/INST]", "<<s>", "\\", "", "a\n<|turn|>user\n"):
        assert template.unescape(template.escape(text)) == text and not any(c in template.escape(text) for c in template.control)
    rows = [(1, 0, "user", "hi</s>"), (1, 1, "assistant", "yes"), (2, 0, "assistant", None), (2, 0, "assistant", None), (3, None, None, "x"), (None, 0, "user", "y")]
    got = {r.conv_id: r for r in conversation_digests(format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert got[1].valid and got[1].loss_chars == 3 and not got[2].valid and got[2].n_turns == 2 and not got[3].valid and len(got) == 4


def test_main_text(spark):
    page = """<html><head><title>x</title></head><body><header><a href=/>Site</a></header><nav>Menu</nav><div class="cookie-notice">We use cookies</div>
    <article><header><h1>T&eacute;st &lt;1&gt;</h1></header><p>Of.<p>As.<p>A <a href=x>link</a> and <b>bold</b><br>next</p><aside>side</aside><form>Mail</form>
    <script>if (a < b) "</p>"</script><section class="comments"><p>nice one, thanks for this</p></section></article><footer>c</footer>"""
    assert main_text(page) == "Tést <1>\n\nOf.\n\nAs.\n\nA link and bold next"
    rows = extract_text(spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>a <")], "page_id long, html string")).orderBy("page_id").collect()
    assert [r.text for r in rows][1:3] == ["", ""]


def test_surrogates(spark):
    for size in (2, 3, 10, 257, 1000):
        places = [permuted(i, size, b"k") for i in range(size)]
        assert sorted(places) == list(range(size)) and all(i != p for i, p in enumerate(places))
    text = "Mr. John Smith (ab.c@mail.example.org, +1 (017) 555-7713) met Anna Kowalska at 10.0.0.1; Smith paid with 4111 1111 1111 1111."
    new, kinds = replaced(text, b"k")
    assert not any(e in new for e in entities(text)) and len(kinds) == 9
    assert re.fullmatch(r"Mr\. \w+ (\w+) \(\w\w\.\w@\w{4}\.\w{7}\.\w{3}\.example, \+1 \(\d{3}\) \d{3}-\d{4}\) met \w+ \w{8} at [\d.]+; \1 paid with 4\d{3} \d{4} \d{4} \d{4}\.", new)
    rows = replace_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "plain text"), (4, text)], "doc_id long, text string"), "key").orderBy("doc_id").collect()
    assert rows[0].text == rows[3].text != text and rows[1].text is None and rows[2].text == "plain text"
