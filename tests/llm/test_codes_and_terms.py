"""Vector codes, SentencePiece ids and the source report against plain versions of them."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stintwise.llm import queries, sentence_pieces, source_audit, vector_codes

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# Made up for the tests: markers and control characters in texts, runs of spaces, nulls, repeats.
TEXTS = ["", None, " ", "   ", "a", " a  b ", "▁x▁▁y", "line\nline  \n", "a\x00b\tc", "日本語 テキスト 𝒳",
         "<s> </s> <0x41>", "word " * 3000, "x" * 5000, "Ein Wort, EIN wort", "é é", "a b"]
GROUPS = [("de", "one"), ("de", "two"), ("de", None), (None, "one"), ("fr", "Ünique"), ("fr", "two")]


@pytest.fixture(scope="module")
def docs(spark):
    made = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "null id"), (3, "   "), (3, "   ")]
    made += [(100 + i, f"der Hund {'bellt' if i % 3 else 'schläft'}, x{i % 7}y don't {'ja ' * (i % 5)}")
             for i in range(90)]
    data = [(i, t, *GROUPS[k % 6], 1, 2) for k, (i, t) in enumerate(made)]
    return spark.createDataFrame(data, "doc_id long, text string, lang string, source string, "
                                       "_block int, chunk int").repartition(5).cache()


def test_ids_equal_those_of_the_library(docs):
    model = sentence_pieces.load_model(MODEL)
    library = SentencePieceProcessor(model_file=MODEL)
    want = []
    for r in docs.collect():
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        want.append((r.doc_id, ids, library.decode(ids)))
    found = sentence_pieces.decode(sentence_pieces.encode(docs, model), model)
    assert rows(found) == sorted(want, key=repr)
    assert rows(sentence_pieces.encode(docs, model, ("ids", "text"))) == sorted(want, key=repr)
    assert rows(sentence_pieces.encode(docs.where("false"), model)) == []


def test_other_models_are_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2
    with open(MODEL, "rb") as f:
        spec = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    spec.pieces[500].piece = "of▁the"
    (tmp_path / "crossing.model").write_bytes(spec.SerializeToString())
    with pytest.raises(ValueError, match="go on past"):
        sentence_pieces.load_model(str(tmp_path / "crossing.model"))


def audited(data, min_docs, top):
    """The report by plain loops over (text, lang, source)."""
    seen, count, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in data:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lowered)
        seen[lang or ""].update(set(terms))
        count[lang or "", source or ""].update(terms)
        groups[lang or ""].add(source or "")
    found = []
    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        def apart(a, b):
            return (a - b) ** 2 // (a + b)

        whole = shares(sum((count[lang, s] for s in sources), Counter()))
        for s in sources:
            p = shares(count[lang, s])
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), o.encode()) for o in sources - {s}
                     for q in [shares(count[lang, o])]]
            own = [(-apart(p[t], whole[t]), t.encode()) for t in kept
                   if count[lang, s][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
                found += [(lang, s, part, i.decode(), -v, k + 1) for k, (v, i) in enumerate(items)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("cells", [source_audit.MATRIX_CELLS, 20])
def test_source_report_equals_plain_loops(docs, monkeypatch, cells):
    monkeypatch.setattr(source_audit, "MATRIX_CELLS", cells)  # few cells: many shares of terms
    data = [(r.text, r.lang, r.source) for r in docs.collect()]
    assert rows(source_audit.divergence(docs, 4, 3)) == audited(data, 4, 3)
    assert rows(source_audit.divergence(docs, 1000)) == audited(data, 1000, 10)
    assert rows(source_audit.divergence(docs.where("false"))) == []


def test_source_report_of_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    data = [(r.text, r.lang, r.source) for r in docs.collect()]
    assert rows(queries.source_divergence(spark, sf001)) == audited(data, 10, 10)


def test_shares_are_exact_for_large_counts():
    count, total = 10**14 + 7, 8 * 10**15 + 1
    assert source_audit.parts(np.array([count]), np.array([total])).tolist() == [
        1 + 10**9 * count // total]



def compressed(data, n_parts, n_entries, n_rounds):
    """Codes by comparing every part with every entry, in Python's whole numbers."""
    def usable(v):
        return v is not None and all(x is not None and np.isfinite(x) for x in v)

    kept = [(i, label, [int(np.floor(float(np.float32(x)) * 4096)) for x in v])
            for i, v, label in data if usable(v)]
    width = len(kept[0][2]) // n_parts
    cut = [[v[k * width:(k + 1) * width] for k in range(n_parts)] for _, _, v in kept]
    first = sorted(range(len(kept)), key=lambda r: kept[r][0])[:n_entries]
    books = [[cut[r][k] for r in first] for k in range(n_parts)]

    def closest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(n_rounds):
        for k, book in enumerate(books):
            members = defaultdict(list)
            for v in cut:
                members[closest(v[k], book)[1]].append(v[k])
            books[k] = [[sum(c) // len(members[i]) for c in zip(*members[i])] if i in members else e
                        for i, e in enumerate(book)]
    text = ",".join(str(x) for book in books for e in book for x in e)
    sha, found, totals = hashlib.sha256(text.encode()).hexdigest(), [], Counter()
    for (i, label, _), v in zip(kept, cut):
        best = [closest(x, book) for x, book in zip(v, books)]
        found.append((i, label, "".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best)))
        totals[label] += found[-1][-1]
    return sorted(((i, c, e, totals[label], sha) for i, label, c, e in found), key=repr)


VECTORS = "vec_id long, embedding array<float>, label int, code string"


def test_codes_equal_exhaustive_search(spark):
    made = np.random.default_rng(5)
    data = [(i, [float(x) for x in np.round(made.normal(size=12), 1)],
             None if i % 7 == 0 else i % 3) for i in range(200)]
    data += [(200 + i, data[3][1], 1) for i in range(40)]  # copies, so that entries tie
    data += [(-1, None, 1), (-2, [1.0, None] * 6, 1), (-3, [float("nan")] * 12, 2),
             (-4, [float("inf")] * 12, None), (5, data[5][1], 2)]
    df = spark.createDataFrame([(*r, "clash") for r in data], VECTORS).repartition(4)
    assert rows(vector_codes.compress(df, 4, 6, 3)) == compressed(data, 4, 6, 3)
    few = df.where("vec_id in (-1, 8, 9)")
    assert rows(vector_codes.compress(few, 3, 16, 2)) == compressed(
        [r for r in data if r[0] in (8, 9)], 3, 16, 2)
    assert rows(vector_codes.compress(df.where("vec_id < 0"))) == []


def test_queries_carry_digests(spark, odd):
    library = SentencePieceProcessor(model_file=MODEL)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    found = queries.piece_digests(spark, odd).collect()
    assert len(found) == spark.read.parquet(f"{odd}/documents.parquet").count()
    for r in found[:200]:
        ids = library.encode(texts[r.doc_id], add_bos=True, add_eos=True)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    vectors = spark.read.parquet(f"{odd}/embeddings.parquet")
    data = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    want = compressed(data, 8, 16, 6)
    assert rows(queries.vector_codes_of_embeddings(spark, odd)) == want
    assert vectors.where(F.col("embedding").isNull()).count() + len(want) == len(data)
