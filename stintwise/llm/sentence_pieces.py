"""Encoding texts with a SentencePiece model, and decoding them.

Where no piece of a model goes on past a white-space marker, a text's ids are those of
its marked words one after the other. So each distinct marked word of the corpus is
segmented once, and the documents put their ids together by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from stintwise.llm.chunk_table import apply_once, gathered, in_blocks, n_shares

MARKER = "▁"
# Larger blocks repeat fewer words; this size takes about 300 MB of a task's memory.
BLOCK_BYTES = 20 << 20
_MARKED = re.compile(" ( *[^ ]*)")


@lru_cache(maxsize=2)
def _processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def load_model(path: str) -> bytes:
    """The model in a file, checked for what ``encode`` relies on.

    The model has to leave texts as they are, but for one marker before them, and no
    piece may hold a marker after another character.
    """
    with open(path, "rb") as f:
        model = f.read()
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = spec.normalizer_spec
    if (rules.precompiled_charsmap or rules.remove_extra_whitespaces
            or not (rules.add_dummy_prefix and rules.escape_whitespaces)):
        raise ValueError(f"{path} changes texts before it encodes them")
    if spec.trainer_spec.treat_whitespace_as_suffix or any(
            MARKER in p.piece.lstrip(MARKER) for p in spec.pieces):
        raise ValueError(f"{path} has pieces that go on past a white-space marker")
    return model


def marked_words(text: str) -> list[str]:
    """A text cut before each run of markers or spaces, without the first of the run."""
    if not text:
        return []
    text = text.replace(MARKER, " ")
    if "  " not in text and text[0] != " ":
        return text.split(" ")
    return [word.replace(" ", MARKER) for word in _MARKED.findall(" " + text)]


FORMS = {"ids": "array<int>", "packed": "binary", "text": "string"}


def encode(docs: DataFrame, model: bytes, forms: tuple[str, ...] = ("ids",)) -> DataFrame:
    """``doc_id`` and the given forms of its ids, begin and end ids included.

    ``ids`` is an array, ``packed`` the same as little-endian 32-bit integers, as token
    files hold them, and ``text`` is what the ids decode to. ``model`` comes from
    ``load_model``. Null texts count as empty and get the begin and end ids only; repeated
    rows and null ids stay. A text is never cut, so a task needs several times the size of
    the longest one in memory.
    """
    def segmented(chunks: list[str]) -> list[str]:
        processor = _processor(model)
        # The library puts a marker before what it encodes, unless that is empty.
        single = [processor.piece_to_id(MARKER)]
        return [",".join(map(str, ids or single)) for ids in processor.encode(chunks)]

    def joined(block: pa.Table, chunks: list[np.ndarray], values: list[str]) -> pa.Table:
        processor = _processor(model)
        sizes = np.array([v.count(",") + 1 for v in values], np.int64)
        starts = np.cumsum(sizes) - sizes
        pieces = np.fromstring(",".join(values), np.int32, sep=",")
        begin, end = (np.array([i], np.int32) for i in (processor.bos_id(), processor.eos_id()))
        made = {form: [] for form in forms}
        for numbers in chunks:
            ids = np.concatenate([begin, pieces[gathered(starts, sizes, numbers)], end])
            for form, values in made.items():
                values.append(ids if form == "ids" else ids.astype("<i4").tobytes()
                              if form == "packed" else processor.decode(ids.tolist()))
        types = {"ids": pa.list_(pa.int32()), "packed": pa.binary(), "text": pa.string()}
        return pa.table({"doc_id": block["doc_id"],
                         **{form: pa.array(values, types[form]) for form, values in made.items()}})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return apply_once(in_blocks(texts, [], BLOCK_BYTES), n_shares(texts), marked_words, segmented, joined,
                      ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}",
                                 *(f"{form} {FORMS[form]}" for form in forms)]))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with a column ``text``, decoded from ``ids``; null ids give an empty text."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            stops = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
            texts = pa.array((_processor(model).decode(ids[a:b].tolist())
                              for a, b in zip(stops, stops[1:])), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=columns)

    encoded = encoded.drop("text")
    columns = [*encoded.columns, "text"]
    schema = encoded.withColumn("text", F.lit("")).schema
    return encoded.mapInArrow(decoded, schema)
