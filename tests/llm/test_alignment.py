"""Token alignment against a plain walk over both token lists."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from trajlens.llm import alignment

# Made-up texts with odd blanks, signs, special-token names and letters outside the vocabularies.
TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", "", None, " ", "  two  blanks \n\n and lines\t", "a▁b is changed by one",
         "<|endoftext|> and </s> are text", "naïve façade 日本語 🙂🙂 end", "x y \x1c z　 w", "l'été 12345 67890 ==== ~~~~", "ends in blanks   ", "far" + " " * 120_000 + "apart"]


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def walk():
    """Groups of a text by walking both token lists byte by byte."""
    a = tokenizers.Tokenizer.from_file(files()[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files()[1])
    with open(files()[0], encoding="utf-8") as f:
        a_bytes = {i: t for t, i in alignment.byte_level_vocabulary(f.read()).items()}
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    def groups(text):
        left = [(i, a_bytes[i]) for i in a.encode(" " + text, add_special_tokens=False).ids] if text else []
        right = [(i, piece(i)) for i in b.encode(text)] if text else []
        if b"".join(t for _, t in left) != b"".join(t for _, t in right):
            return []
        out, x, y, ahead = [], [], [], 0
        while left or right:
            side, tokens = (x, left) if ahead <= 0 else (y, right)
            i, t = tokens.pop(0)
            side.append(i)
            ahead += len(t) if side is x else -len(t)
            if ahead == 0 and x and y:
                out.append((x, y))
                x, y = [], []
        return out
    return groups


def test_groups_equal_a_walk_over_both_token_lists(spark, walk):
    rng = random.Random(5)
    words = ["thing", "Überall", "running,", "x\ny", "🙂", "1234", "it's", "\t", " ", "=====", "a" * 700]
    texts = [*TEXTS, *(" ".join(rng.choices(words, k=300)) for _ in range(6))]
    docs = spark.createDataFrame([(i // 2, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, row string, piece int")
    expected = sorted((i // 2, walk(t)) for i, t in enumerate(texts))
    assert sum(not g for _, g in expected) == 3         # empty, null, and the one text that is not given back
    for size in (1 << 16, 200):                         # in one piece, and in ranges that also begin inside words
        aligned = alignment.align(docs, *files(), range_bytes=size)
        got = aligned.join(alignment.groups(aligned), "row").collect()
        assert sorted((r["doc_id"], [(g["a"], g["b"]) for g in r["groups"]]) for r in got) == expected
    assert alignment.align(docs.where("false"), *files()).count() == 0


def test_fragments_of_any_division_compose_to_the_whole():
    with open(files()[0], encoding="utf-8") as a, open(files()[1], "rb") as b:
        tokens = alignment.Tokenizers(a.read(), b.read())
    text = " Überall naïve running 🙂🙂 tokenization, 日本語 of uncommonness"
    n = len(text.encode())

    def fragment(begin, end):
        ok, *sides = tokens.fragments([text], np.array([begin]), np.array([end]))
        return [side[0].as_py() for side in sides]
    whole = fragment(0, n)
    assert any(fragment(0, cut)[0][-1] % 2 == 0 for cut in range(12, n))       # some stretches are open at the end
    for size in range(1, n):
        parts = [fragment(i, min(i + size, n)) for i in range(0, n, size)]
        assert [sum(side, []) for side in zip(*parts)] == whole


def test_report_counts_links_over_all_documents(spark, walk, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    groups = {i: walk(t) for i, t in enumerate(TEXTS)}
    links = {i: [(a, b) for x, y in g for a in x for b in y] for i, g in groups.items()}
    count = Counter(link for found in links.values() for link in set(found))
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    expected = {}
    for i, g in groups.items():
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        expected[i] = (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(links[i]),
                       sum(count[l] == best[l[0]] for l in links[i]), sum(count[l] for l in links[i]),
                       hashlib.sha256(text.encode()).hexdigest() if g else "")
    assert {r[0]: tuple(r[1:]) for r in alignment.alignment_report(spark, str(tmp_path)).collect()} == expected
    aligned = alignment.align(docs, *files())
    sums = lambda size: sorted(tuple(r) for r in alignment.link_scores(aligned, alignment.count_links(aligned), size).collect())
    assert sums(20) == sums(2_000_000)                  # several slices of the counts give the same sums
