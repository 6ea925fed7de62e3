"""Token links of two tokenizers against all pairs; the texts are made up for the test."""

import os
from collections import Counter
from hashlib import sha256

import sentencepiece
from tokenizers import Tokenizer

from kestrel.llm.token_alignment import byte_level, byte_of_letter, token_links

TEXTS = ["The quick brown fox", "Größe über 12.345 €, naïve café", "tabs\tand\n\nlines  with   blanks", "<|endoftext|> <s> [INST]", "日本語のテキスト 😀👍🏽",
         "x", " ", "a" * 3000, "The quick brown fox jumps", "don't we'll I'm", "ﬁne Ⅷ   wide　space", "é", "\u0000\u0007"]


def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_ids_equal_the_tokenizer(spark):
    own = Tokenizer.from_file(paths()[0])
    own.encode_special_tokens = True
    for text in TEXTS:
        assert byte_level(paths()[0]).encode([text])[0] == own.encode(" " + text, add_special_tokens=False).ids


def brute_force(texts):
    """Both token lists of each text, its groups and links, by the definition."""
    first, second = Tokenizer.from_file(paths()[0]), sentencepiece.SentencePieceProcessor(model_file=paths()[1])
    first.encode_special_tokens = True
    letters, out = byte_of_letter(), []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {f" {text}".encode()}:
            out.append(([], [], "", 0))
            continue
        spans = [[(sum(map(len, side[:k])), sum(map(len, side[:k + 1]))) for k in range(len(side))] for side in (a_bytes, b_bytes)]
        links = [(a[i], b[j]) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if max(x[0], y[0]) < min(x[1], y[1])]
        cuts = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        groups = [[",".join(str(t) for t, x in zip(ids, side) if start < x[1] <= end) for ids, side in zip((a, b), spans)] for start, end in zip([0, *cuts], cuts)]
        out.append(((a, b), links, sha256(";".join("|".join(g) for g in groups).encode()).hexdigest(), len(groups)))
    return out


def test_links_equal_all_pairs(spark):
    texts = [*(t for t in TEXTS if len(t) < 100), None, "", *["The quick brown fox"] * 40]
    want = brute_force(texts)
    counts = Counter(link for _, links, _, _ in want for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    frame = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_links int").repartition(3)
    got = {r.doc_id: r for r in token_links(frame, *paths()).collect()}
    assert len(got) == len(texts)
    for k, (ids, links, digest, n_groups) in enumerate(want):
        row = got[k]
        assert (row.n_a, row.n_b) == (tuple(map(len, ids)) if ids else (0, 0))
        assert (row.n_groups, row.n_links, row.groups_sha256) == (n_groups, len(links), digest)
        assert row.n_best == sum(counts[link] == best[link[1]] for link in links) and row.count_sum == sum(counts[link] for link in links)
    assert sum(bool(w[1]) for w in want) > 45


def test_empty_table(spark):
    assert token_links(spark.createDataFrame([], "doc_id long, text string"), *paths()).count() == 0
