"""Corpus operators against plain versions of their rules, on small made-up texts with odd rows among them."""

import hashlib
import itertools
import random
import re
import time
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from trajlens.llm import decontamination, lines, packing, pii, repeats, resampling, sharding, simhash, toxicity

SCHEMA = "doc_id long, text string, source string, lang string"
BLANKS = " \t\n\x0b\x0c\r"


def sentence(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared passages and lines, empty and null texts, a very long one."""
    rng = random.Random(3)
    passage, line = sentence(rng, 45), "A line that many Documents carry at their very end"
    out = {i: sentence(rng, rng.randrange(1, 160)) for i in range(60)}
    for i in range(0, 60, 4):
        out[i] = f"{out[i]} {passage}\n \t{line.upper() if i % 8 else line} \nend {i}"
    out |= {60: out[4], 61: out[4], 62: out[8] + " more", 63: "", 64: None, 65: "été fin", 66: " \n \t\n",
            67: sentence(rng, 20_000, 90_000) + " " + passage + " " + passage, 68: passage}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "hot" if i % 3 else None, "en") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit("x")).withColumn("_id", F.lit(5)).persist()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_equal_a_scan_of_all_windows(docs, texts):
    first, expected = set(), {}
    for i in sorted(texts):
        w = words(texts[i])
        gone = [False] * len(w)
        for at in range(len(w) - 19):
            window = tuple(w[at:at + 20])
            if window in first:
                gone[at:at + 20] = [True] * 20
            first.add(window)
        expected[i] = (" ".join(x for x, g in zip(w, gone) if not g), len(w), sum(gone))
    for bits in (21, 24):       # a full filter must not change the result
        got = repeats.drop_repeated_passages(docs, log2_bits=bits).collect()
        assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in got} == expected


def test_rows_at_one_place_are_not_copies_of_each_other(spark):
    text = " ".join(map(str, range(40)))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert {r["n_removed"] for r in repeats.drop_repeated_passages(rows).collect()} == {0}


def test_repeated_lines_stay_in_the_last_document(docs, texts):
    key = lambda l: l.strip(BLANKS).lower()
    holders = defaultdict(set)
    for i, t in texts.items():
        for l in (t or "").split("\n"):
            holders[key(l)].add(i)
    common = {k: max(v) for k, v in holders.items() if len(k) >= 40 and len(v) >= 5}
    assert common
    got = lines.drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "lines_dropped"]
    for r in got.collect():
        t = texts[r["doc_id"]]
        kept = None if t is None else "\n".join(
            l for l in t.split("\n") if common.get(key(l), r["doc_id"]) == r["doc_id"])
        assert r["text"] == kept


def test_near_duplicate_groups_equal_all_pairs(docs, texts):
    prints = {}
    for i, t in texts.items():
        w = words((t or "").lower())
        h = [xxhash.xxh64_intdigest(" ".join(w[k:k + 3]), 42) for k in range(max(1, len(w) - 2))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    got = simhash.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in got} == {
        i: (prints[i], group[i]) for i in prints}


def test_every_close_pair_agrees_on_chosen_blocks():
    rng = random.Random(1)
    masks = simhash.block_masks(3)
    for _ in range(300):
        flips = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(flips & m == 0 for m in masks)


def test_leaks_are_found_and_clean_texts_left_alone(spark, docs):
    rng = random.Random(9)
    items = [sentence(rng, n, 3000) for n in (15, 30, 60)]
    reworded = items[2].split()
    reworded[5:50:9] = ["other"] * len(reworded[5:50:9])
    leaks = spark.createDataFrame([(100, "so " + items[0].upper() + " end"), (101, sentence(rng, 90) + " " + items[1]),
                                   (102, " ".join(reworded))], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (None, "x")], "item_id long, text string")
    found = decontamination.find_contamination(docs.select("doc_id", "text").unionByName(leaks), bench)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(100, 0), (101, 1), (102, 2)}


def test_reworded_short_items_are_found_at_every_offset(spark):
    # Made-up items: rare words that stay, among common words of which some are replaced.
    rng = random.Random(12)
    items, rows = [], [(i, sentence(rng, 200, 60)) for i in range(40)]
    for i, n in enumerate((15, 19, 24, 30)):
        item = [f"rare{i}x{k}" if k % 3 == 1 else f"w{rng.randrange(60)}" for k in range(n)]
        items.append(" ".join(item))
        for share in (0.2, 0.35):
            for offset in range(n + 8):
                new = list(item)
                for k in rng.sample([k for k in range(n) if k % 3 != 1], int(share * n)):
                    new[k] = f"new{rng.randrange(60)}"
                around = sentence(rng, offset, 60), " ".join(new), sentence(rng, 50, 60)
                rows.append((1000 * (i + 1) + len(rows), " ".join(around)))
    found = decontamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"),
                                               spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(d, d // 1000 - 1) for d, _ in rows if d >= 1000}


def test_common_subsequence():
    rng = random.Random(2)
    for _ in range(50):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(1, 12))] for _ in "ab")
        row = [0] * (len(b) + 1)
        for x in a:
            row = list(itertools.accumulate(range(1, len(b) + 1), lambda last, j: row[j - 1] + 1 if x == b[j - 1]
                                            else max(last, row[j]), initial=0))
        assert decontamination.common_subsequence(a, b) == row[-1]


def test_packing_places_every_word_once_without_conflicts(docs, texts):
    plan = packing.pack_sequences(docs, capacity=200, per_source=2).toPandas()
    assert set(plan["doc_id"]) == set(texts)
    for i, part in plan[plan["n_words"] > 0].groupby("doc_id"):
        part = part.sort_values("first_word")
        assert part["first_word"].tolist() == [0, *part["n_words"].cumsum()[:-1]]
        assert part["n_words"].sum() == len(words(texts[i]))
    for _, part in plan.sort_values("position").groupby("sequence_id"):
        assert part["n_words"].sum() <= 200
        part = part[part["n_words"] > 0]        # a text without words conflicts with none
        assert len({(texts[i] or "").lower() for i in part["doc_id"]}) == len(part)
        assert sum(i % 3 != 0 for i in part["doc_id"]) <= 2


def test_texts_without_words_open_no_sequences(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 50), "s") for i in range(10)] + [(i, ("", None, " \n")[i % 3], "s") for i in range(10, 300)]
    plan = packing.pack_sequences(spark.createDataFrame(rows, "doc_id long, text string, source string"), capacity=200).toPandas()
    assert sorted(plan["doc_id"]) == list(range(300))
    assert plan.groupby("sequence_id")["n_words"].sum().min() > 0


def test_near_copies_are_packed_apart(spark):
    # Made-up copies of one text, each with another last word.
    rng = random.Random(8)
    text = sentence(rng, 300)
    rows = [(i, f"{text} end{i}", f"s{i}") for i in range(8)] + [(i, sentence(rng, 300), f"s{i}") for i in range(8, 16)]
    docs = spark.createDataFrame([*rows, (None, text, "s"), (None, None, None)], "doc_id long, text string, source string")
    group = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    assert len({group[i] for i in range(8)}) < 8
    plan = packing.pack_sequences(docs, near_copies=True).toPandas()
    assert len(plan) == len(rows) + 2
    for _, part in plan.dropna().groupby("sequence_id"):
        assert len({group[i] for i in part["doc_id"]}) == len(part)


def test_best_fit_takes_the_tightest_sequence_without_conflict():
    placed = packing.best_fit([6, 5, 4, 4], [1, 2, 1, 4], [1, 2, 4, 8], 10)
    assert placed == [(0, 0), (1, 0), (1, 5), (0, 6)]


def test_shards_move_only_into_the_new_one(docs):
    rows = sharding.assign_shards(docs, 5).collect()
    assert {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} <= {5}
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_personal_data_spans(spark):
    # Made-up personal data.
    text = ("é mail a.b@c.example.org_x@d.ef, host 10.0.0.256 or 010.1.2.3.4 card 4111 1111 1111 1111 "
            "and 4111 1111 1111 1112; +49 (30) 1234-567 iban GB82 WEST 1234 5698 7654 32, GB82 WEST 1234 5698 7654 33")
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "1" * 50_000 + "." * 50_000 + "a" * 50_000)],
                                 "doc_id long, text string")
    got = {r["doc_id"]: r for r in pii.find_personal_data(rows).collect()}
    cut = lambda kind: [text[s["start"]:s["end"]] for s in got[1][kind]]
    assert cut("email") == ["a.b@c.example.org", "_x@d.ef"]
    assert cut("ip") == ["010.1.2.3"]
    assert cut("card") == ["4111 1111 1111 1111"]
    assert cut("phone") == ["+49 (30) 1234-567"]
    assert cut("iban") == ["GB82 WEST 1234 5698 7654 32"]
    assert all(not got[i][k] for i in (2, 3, 4) for k in ("email", "ip", "card", "phone", "iban"))


def test_texts_full_of_personal_data_take_time_in_line_with_their_length(spark):
    # Addresses made up for the test.
    parts = [f"u{i}@ex.org" for i in range(20_000)]
    text = " ".join(parts)
    found = pii.find_personal_data(spark.createDataFrame([(1, text), (2, "a@b.c")], "doc_id long, text string"))
    started = time.monotonic()
    got = {r["doc_id"]: [(s["start"], s["end"]) for s in r["email"]] for r in found.select("doc_id", "email").collect()}
    assert time.monotonic() - started < 30
    assert [text[a:b] for a, b in got[1]] == parts and got[2] == [(0, 5)]


def test_columns_named_like_results_or_steps(spark):
    line = "a line of at least forty characters, found everywhere"
    rows = spark.createDataFrame([(i, line) for i in range(6)], "doc_id long, text string")
    extra = ("cut", "row", "lines_dropped", "_key", "_start", "start", "lane", "key", "shard", "slot", "rows")
    clashing = rows.select("*", *[F.lit("x").alias(c) for c in extra])
    kept = lines.drop_repeated_lines(clashing)
    assert sorted(kept.columns) == sorted(clashing.columns)
    assert {(r["doc_id"], r["text"], r["lines_dropped"], r["cut"]) for r in kept.collect()} == {
        (i, line if i == 5 else "", int(i != 5), "x") for i in range(6)}
    placed = sharding.assign_shards(clashing, 3)
    assert sorted(placed.columns) == sorted([*clashing.columns, "grown_shard"])
    taken = [(r["shard"], r["slot"]) for r in placed.collect()]
    sizes = Counter(shard for shard, _ in taken)
    assert sorted(taken) == [(shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])]
    assert {r["start"] for r in placed.collect()} == {"x"}


def test_ibans_end_at_their_country_s_length(spark):
    # Made-up texts around the usual sample IBANs.
    german, british, norwegian = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"
    cases = [(f"{german} 2024-05-01", [german]), (f"é {british} BIC DEUTDEFF", [british]),
             (f"{norwegian} {german} {british} 17 ACCOUNT", [norwegian, german, british]),
             (f"DE12 3456 {british} 99", [british]), (f"{german}0", []), (f"{german[:-1]}1 2024", [])]
    rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = {r["doc_id"]: r["iban"] for r in pii.find_personal_data(rows).collect()}
    assert [[t[s["start"]:s["end"]] for s in got[i]] for i, (t, _) in enumerate(cases)] == [found for _, found in cases]
    assert [s["score"] > 0.9 for s in got[2]] == [False, False, True]


def test_resampling_prefers_text_like_the_target(spark):
    rng = random.Random(4)
    good = [(i, " ".join(f"good{rng.randrange(50)}" for _ in range(60))) for i in range(100)]
    junk = [(i, " ".join(f"junk{rng.randrange(50)}" for _ in range(60))) for i in range(100, 200)]
    rows = spark.createDataFrame([*good, *junk, (200, None), (None, "x")], "doc_id long, text string")
    kept = [r["doc_id"] for r in resampling.resample(rows, rows.where("doc_id < 50"), keep=0.4).collect()]
    assert len(kept) == len(set(kept)) == round(0.4 * 201)
    assert sum(i < 100 for i in kept) >= 78


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults mark the toxic texts.
    rng = random.Random(5)
    insults = ["blorgface", "snarkwit", "drubhead"]
    rows = []
    for i in range(900):
        w = sentence(rng, 80).split()
        if i % 3 == 0:
            w[::20] = [rng.choice(insults) for _ in w[::20]]
        rows.append((i, " ".join(w), int(i % 3 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(data.select("doc_id", "text"), data.where("doc_id < 600").select("doc_id", "toxic"))
    scored = data.where("doc_id >= 600").withColumn("score", toxicity.toxicity(F.col("text"), model)).collect()
    assert sum((r["score"] >= 0.7) == bool(r["toxic"]) for r in scored) >= 0.95 * len(scored)
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r["s"] < 0.7 for r in odd.select(toxicity.toxicity(F.col("text"), model).alias("s")).collect())


def test_empty_tables(spark, docs):
    none, bench = docs.where("false"), spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    for result in (repeats.drop_repeated_passages(none), lines.drop_repeated_lines(none),
                   simhash.near_duplicate_groups(none), decontamination.find_contamination(none, bench),
                   packing.pack_sequences(none), sharding.assign_shards(none, 3), pii.find_personal_data(none),
                   resampling.resample(none, none),
                   none.select(toxicity.toxicity(F.col("text"), toxicity.train(none, none.selectExpr(
                       "doc_id", "1 as toxic"))))):
        assert result.count() == 0
