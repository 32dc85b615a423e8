"""The text operators against brute force on small made-up rows, odd ones included."""

import re
import textwrap
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stintwise.llm import (decontamination, licenses, line_runs, long_matches, mixing,
                           near_duplicates, personal_data, quality_ledger, toxicity)
from stintwise.llm.frames import stored

GAP = re.compile(r"[\x20\x09-\x0D]+")


def words(text):
    return [w for w in GAP.split(text or "") if w]


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def sentence(start, n):
    """Made-up words that don't repeat."""
    return " ".join(f"w{start + i}x" for i in range(n))


LONG = sentence(0, 120)
# Made up for the tests: copies, near copies, shared lines, nulls, ties and repeated rows.
ROWS = [(1, LONG, "a"), (2, LONG, "a"), (3, LONG.replace("w60x", "Other"), None),
        (4, sentence(500, 60) + "\n  Shared LINE é \nend", "b"), (4, None, "b"), (None, "", "b"),
        (5, sentence(700, 2), "c"), (6, sentence(700, 2), "c"), (6, sentence(700, 2), "c"),
        (7, "\n\n \t", "c"), (None, LONG + "\nshared line é", None),
        (8, "aich " * 400 + "\nshared line é", "b"), (9, sentence(900, 3000) + "\nDup\nDup", "b")]


@pytest.fixture(scope="module")
def docs(spark):
    # n_lines clashes with a column that some operators add.
    return spark.createDataFrame([(*r, "en", 7, 1) for r in ROWS],
                                 "doc_id long, text string, source string, lang string, "
                                 "n_chars long, n_lines int").repartition(3).cache()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_near_duplicates_equal_brute_force(docs):
    sets = []
    for _, text, _ in ROWS:
        ws = words(lower(text))
        sets.append({tuple(ws[i:i + 3]) for i in range(max(1, len(ws) - 2))} if ws else set())
    group = list(range(len(ROWS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(list)
    for g, (i, _, _) in zip(group, ROWS):
        least[g] += [i] if i is not None else []
    want = [(i, len(s), min(least[g], default=None))
            for g, (i, _, _), s in zip(group, ROWS, sets)]
    found = near_duplicates.near_duplicates(docs, 3, 85)
    assert rows(found.select("doc_id", "n_shingles", "component_id")) == sorted(want, key=repr)


def test_chain_of_links_is_one_group(spark):
    # Each text shares most of its words with the next only.
    texts = [(i, sentence(8 * i, 150)) for i in range(12)]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    found = near_duplicates.near_duplicates(df, 3, 85).collect()
    assert {r.component_id for r in found} == {0}


def test_components_are_looked_up_once_a_text(spark, monkeypatch):
    # Made up: near copies of one text, each of which stands in many lists.
    texts = [(i, LONG.replace(f"w{2 * i}x", "other")) for i in range(40)]
    placed, place = [], near_duplicates._placed

    def counted(members, found):
        placed.append((members.count(), members.select("class").distinct().count()))
        return place(members, found)

    monkeypatch.setattr(near_duplicates, "_placed", counted)
    df = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(df, 3, 85).collect()} == {0}
    assert placed and all(n == classes for n, classes in placed)


def test_stored_tables_leave_no_shuffled_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {name for i in range(files.size())
                if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    out = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    deadline = time.monotonic() + 20
    while (left := shuffled() - before) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not left
    assert out.count() == 7


def test_ledger_counts(docs):
    want = []
    for i, text, _ in ROWS:
        ws = words(text)
        runs = Counter(tuple(ws[k:k + 3]) for k in range(len(ws) - 2))
        inside = {k + d for k in range(len(ws) - 2) for d in range(3)
                  if runs[tuple(ws[k:k + 3])] > 1}
        held = [x for x in (text or "").split("\n") if words(x)]
        want.append((i, len(ws), sum(map(len, ws)), len(held) - len(set(held)), len(inside)))
    found = quality_ledger.measure(docs)
    assert rows(found.select("doc_id", "n_words", "word_chars", "n_dup_lines",
                             "n_repeat_words")) == sorted(want, key=repr)
    cost = {r.rule: r for r in quality_ledger.ablations(found, "base").collect()}
    assert cost["short"].failed == sum(len(words(t)) < 50 for _, t, _ in ROWS)


@pytest.mark.parametrize("batches", [1, 5])
def test_repeated_bytes_are_cut(spark, docs, batches):
    texts = [(t or "").encode() for _, t, _ in ROWS]
    size = long_matches.LENGTH
    seen = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    want = set()
    for t in texts:
        gone = {k for i in range(len(t) - size + 1) if seen[t[i:i + size]] > 1
                for k in range(i, i + size)}
        want.add((len(t), len(gone)))
    family = long_matches.SuffixFamily(spark)
    for part in docs.randomSplit([1.0] * batches, seed=1):
        family.add(part)
    assert len(family.runs) <= 3
    spans = family.repeated()
    found = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"), F.octet_length(
        F.coalesce("text", F.lit(""))).alias("n")).join(spans, "key", "left").collect()
    assert {(r.n, sum(s.end - s.start for s in r.spans or ())) for r in found} == want


def test_kept_bytes(spark):
    text = "é" * 150 + "!" + sentence(0, 50)
    df = spark.createDataFrame([(1, text), (2, "é" * 150 + "?")], "doc_id long, text string")
    kept = {r.doc_id: bytes(r.kept_bytes) for r in long_matches.cut_repeated(df).collect()}
    assert kept == {1: text.encode()[300:], 2: b"?"}


def test_strings_around_a_shared_phrase_are_not_listed(spark, monkeypatch):
    # Made up: 30 texts share 100 bytes, and two of them a longer passage.
    phrase, passage = sentence(0, 20)[:100], sentence(100, 50)
    texts = [sentence(1000 * i, 40) + phrase + sentence(1000 * i + 500, 40) for i in range(1, 31)]
    texts += [sentence(50_000, 40) + passage, passage + sentence(60_000, 40)]
    counts, write = {}, long_matches.stored

    def counted(df, name):
        out = write(df, name)
        counts[name] = out.count()
        return out

    monkeypatch.setattr(long_matches, "stored", counted)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.removed for r in long_matches.cut_repeated(df).collect()}
    assert {i for i, spans in found.items() if spans} == {30, 31}
    assert [(s.start, s.end) for s in found[31]] == [(0, len(passage))]
    # Around each end of the passage, some groups of neighbouring strings differ.
    assert counts["strings"] <= 8 * long_matches.GROUP


@pytest.mark.parametrize("batches", [1, 6])
def test_common_lines_go(spark, docs, batches):
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    seen = Counter(k for _, t, _ in ROWS for k in {key(x) for x in (t or "").split("\n")})
    want = []
    for i, text, _ in ROWS:
        held = (text or "").split("\n")
        kept = [x for x in held if not key(x) or seen[key(x)] < 3]
        want.append((i, len(held), len(held) - len(kept), "\n".join(kept)))
    runs = line_runs.LineRuns(spark)
    for part in docs.randomSplit([1.0] * batches, seed=1):
        runs.add(part)
    assert len(runs.runs) == (1 if batches == 1 else 3)
    found = runs.drop_common(docs, 3).select("doc_id", "n_lines", "n_dropped",
                                             F.coalesce("text", F.lit("")))
    assert rows(found) == sorted(want, key=repr)
    whole = runs.drop_common(docs, 3, max_share=0.5).where("doc_id = 1").first()
    assert whole.text == LONG


def test_mix_meets_its_targets(docs):
    found = mixing.mix(docs).collect()
    assert sorted(r.size for r in found) == sorted(len(words(t)) for _, t, _ in ROWS)
    taken, target = defaultdict(int), {}
    for r in found:
        assert r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    total = sum(r.size for r in found)
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - target[s]) <= 2 * mixing.BLOCK for s in target)
    assert rows(mixing.mix(docs)) == sorted(map(tuple, found), key=repr)


def test_benchmark_passages_with_replaced_words(spark, docs):
    item = sentence(9000, 40)
    changed = item.replace("w9011x", "new").replace("w9025x", "NEW,")
    df = docs.select("doc_id", "text").union(spark.createDataFrame(
        [(50, f"{sentence(1, 30)} {changed.upper()} end"), (51, " ".join(item.split()[:9]))],
        "doc_id long, text string"))
    items = spark.createDataFrame([(1, item), (2, None), (3, "short item")],
                                  "item_id long, text string")
    assert rows(decontamination.contaminated(df, items)) == [(50, 1, 38, 40)]
    left = decontamination.without_contaminated(df, items)
    assert left.count() == len(ROWS) + 1 and left.where("doc_id = 50").isEmpty()


def test_short_benchmark_items_match_whole_lines(spark):
    # Made-up questions of fewer words than a seed spans.
    texts = {1: "What is  two, and TWO?", 2: "Notes\nwhat is two and two\nEnd", 3: "", 4: None,
             5: "He asked what is two and two today", 6: "\n \n", 7: "Why\nnot?", 8: "why"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, "what is two and two?"), (2, "Why not"), (3, "?"),
                                   (4, sentence(0, 9))], "item_id long, text string")
    assert rows(decontamination.contaminated(df, items)) == [
        (1, 1, 5, 5), (2, 1, 5, 5), (7, 2, 2, 2)]


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts: toxic ones hold one of two marked words among ordinary ones.
    text = lambda i: " ".join(["blarg" if k == 9 and i % 4 == 0 else f"t{(i * 7 + k * k) % 97}"
                               for k in range(30)])
    df = spark.createDataFrame([(i, text(i), int(i % 4 == 0)) for i in range(800)]
                               + [(900, None, None), (901, "", None)],
                               "doc_id long, text string, toxic int")
    found = toxicity.score(df, df.where("doc_id < 600")).join(df, "doc_id")
    assert found.where("doc_id between 600 and 799 and predicted != toxic").count() <= 4
    assert found.where("doc_id >= 900 and score between 0 and 1").count() == 2


def test_toxicity_counts_rare_terms_of_every_labelled_text(spark, monkeypatch):
    # Made-up texts: each toxic one holds a word of its own after the same ordinary word.
    text = lambda i: " ".join(f"t{(i * 7 + k * k) % 97}" for k in range(20)) + (
        f" plain rare{i}" if i % 4 == 0 else " plain")
    df = spark.createDataFrame([(i, text(i), int(i % 4 == 0)) for i in range(200)] + [(0, text(0), 1)],
                               "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(i, f"rare{i}") for i in range(0, 200, 4)] + [(0, "rare0")],
                                  "doc_id long, text string").union(df.select("doc_id", "text"))

    def found():
        return sorted(tuple(r) for r in toxicity.ClassModels(df).features(
            asked.withColumn("own", F.col("text").startswith("rare"))).collect())

    held = found()
    assert all(r[2] > 0 and r[4] > 0 for r in held if r[1])
    monkeypatch.setattr(toxicity, "MOST_HELD", 20)
    joined = found()
    assert len(joined) == len(held)
    assert all(a == pytest.approx(b, abs=1e-5) for a, b in zip(joined, held))


def test_licence_notices(spark, docs):
    df = docs.select("doc_id", "text").union(spark.createDataFrame(
        [(50, "x y\nreleased under THE mit license\nz"), (51, "Released under the new license.")],
        "doc_id long, text string"))
    assert [r[:2] for r in rows(licenses.license_notices(df))] == [(50, "MIT")]


def test_licence_notices_inside_sentences_and_across_lines(spark):
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this "
             "software and associated documentation files (the \"Software\"), to deal in the "
             "Software without restriction, including without limitation the rights to use, copy, "
             "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
             "and to permit persons to whom the Software is furnished to do so, subject to the "
             "following conditions:")
    gpl = dict(licenses.known_templates())["GPL-2.0"]
    texts = [grant, "x\n# " + "\n# ".join(textwrap.wrap(grant, 60)) + "\ny", "My tool\nMIT License\n",
             "All texts on this site were written by our readers and are licensed under CC BY 4.0.",
             "Both are licensed under CC BY-NC 4.0 and not sold.", f"{sentence(0, 50)} {gpl}",
             "We like the MIT license best."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r[:2] for r in rows(licenses.license_notices(df))] == [
        (0, "MIT"), (1, "MIT"), (2, "MIT"), (3, "CC-BY-4.0"), (4, "CC-BY-NC-4.0"), (5, "GPL-2.0")]


def test_personal_data_places(spark):
    # Made-up addresses and numbers, and text that is slow for careless patterns.
    texts = ["a@b.c_d@e.f 1.2.3.4.5 300.1.1.1 é4111-1111 1111 1111 +1 (22) 345-6789-", None, "",
             "9" * 6000 + " " + "a" * 50000 + " " + "4 " * 3000 + "x@y" + ".a" * 9000]
    want = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.s for r in personal_data.personal_data(df).select(
        "doc_id", personal_data.written(F.col("base")).alias("s")).collect()}
    emails = [f"email:{m.start()}:{m.end()}" for m in re.finditer(want["email"], texts[0])]
    phone = f"phone:{texts[0].index('+')}:{texts[0].rindex('-')}"
    assert found[0].split(",") == [*emails, "ip:12:19", "card:33:52", phone]
    assert found[1] == found[2] == "" and found[3].startswith("email:")


def test_named_secrets_and_numbers_without_plus_sign(spark):
    # Made-up secrets and phone numbers.
    texts = ["my password = correcthorse ok", "Secret:swordfish", "call 0171 234 56789 now"]
    texts += [f"call +49 {170 + i % 9} {2345678 + 37 * i} now" for i in range(150)]
    texts += [f"call 0{170 + i % 9} {2345678 + 37 * i} now" for i in range(150)]
    texts += [f"room {i} of 2{i % 10}" for i in range(150)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.added]
             for r in personal_data.personal_data(df).collect()}
    assert found[0] == ["correcthorse"] and found[1] == ["swordfish"]
    assert "0171 234 56789" in found[2]
    assert not any(found[i] for i in range(303, 453))


def test_private_formats_are_learned_from_every_candidate(spark, monkeypatch):
    learned = []
    fit = personal_data.GBTClassifier.fit
    monkeypatch.setattr(personal_data.GBTClassifier, "fit", lambda self, rows: learned.append(
        rows.agg(F.sum("weight")).first()[0]) or fit(self, rows))
    # Made-up addresses and room numbers, more than 20,000 to learn from.
    df = spark.range(300).select(F.col("id").alias("doc_id"), F.expr(
        "array_join(transform(sequence(1, 100), i -> concat('a', i, '@b', id, '.org room ', i)), ' ')")
        .alias("text"))
    personal_data.personal_data(df).count()
    assert learned[0] > 60_000


def test_no_rows(spark, docs):
    none = docs.where("false")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert line_runs.drop_common_lines(none).count() == 0
    assert long_matches.cut_repeated(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert personal_data.personal_data(none).count() == 0
    assert toxicity.score(none, none.withColumn("toxic", F.lit(1))).count() == 0
    assert quality_ledger.measure(none).count() == 0


def test_pipeline_keeps_one_clean_document_of_each_kind(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, sentence(905, 30))], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in found} == {1, 4}
    assert all(r.taken > 0 for r in found)


def test_pages_lose_shared_lines_and_copies_stay_whole(spark, scratch):
    # Made-up pages of which six tenths are the same, and copies with one word replaced in each.
    frame = f"{sentence(0, 30)}\n{sentence(30, 30)}"
    own = {i: sentence(1000 * i, 40) for i in range(1, 13)}
    copy = [sentence(50_000 + 10 * i, 10) for i in range(12)]
    near = {100 + i: "\n".join(copy).replace(f"w{50_005 + 10 * i}x", "new") for i in range(12)}
    texts = {**{i: f"{frame}\n{text}" for i, text in own.items()}, **near, 200: frame, 201: None,
             202: ""}
    df = spark.createDataFrame([(i, text, "en", "a", 0) for i, text in texts.items()],
                               "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.lines(spark, df, scratch).collect()}
    assert got == {**own, **near, 200: "", 201: None, 202: ""}
