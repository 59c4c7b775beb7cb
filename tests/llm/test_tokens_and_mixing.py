"""Token counts, token files and source mixing."""

import os
import posixpath
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpilot.llm.id_codec import decode_ids, encode_ids
from stockpilot.llm.mixing import mix_sources
from stockpilot.llm.token_counts import count_tokens, load_counter
from stockpilot.llm.token_files import read_token_files, text_encoder, token_file_index, write_token_files
from stockpilot.session import run_dir

TEXTS = [None, "", " ", "Hello, World.", "it's DON'T ﬁ ΟΔΟΣ İ ß 12a³½", "a\x1cb c\x00d", "<|endoftext|> x", "é́ naïve", "word " * 30_000, "word"]


@pytest.mark.parametrize(
    "ids",
    [[], [0], [7] * 5000, np.random.default_rng(1).integers(0, 50_000, 3000), np.minimum(np.random.default_rng(2).zipf(1.3, 90_000), 49_000), [2**20 - 1, 3]],
)
def test_blocks_round_trip(ids):
    ids = np.array(ids, dtype=np.uint32)
    assert np.array_equal(decode_ids(encode_ids(ids)), ids)


def test_damaged_blocks_are_refused():
    block = bytearray(encode_ids(np.arange(5000) % 700))
    block[len(block) // 2] ^= 1
    with pytest.raises(ValueError):
        decode_ids(bytes(block))
    with pytest.raises(ValueError):
        encode_ids(np.array([1 << 20]))


def test_token_files_hold_what_the_library_gives(spark, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in reversed(list(enumerate(TEXTS)))], "doc_id long, text string, key string")
    out = run_dir(spark, "token-files-test")
    write_token_files(docs, out, path, word_by_word=True)
    assert {r.key: r.ids for r in read_token_files(spark, out).collect()} == want
    start = 0
    for row in sorted(token_file_index(spark, out).collect(), key=lambda r: r.key):
        ids = np.array(want[row.key], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = run_dir(spark, "token-files-test")
    write_token_files(docs.where("doc_id < 0"), empty, path)
    assert token_file_index(spark, empty).count() == 0


def test_words_encode_as_whole_texts_do(tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    by_word, whole = text_encoder(path, True), text_encoder(path, False)
    for code in [*range(1, 0x600), *range(0x1E00, 0x2100), 0x3000, 0xFEFF]:
        for text in (f"ab{chr(code)}cd x", f"{chr(code)} Q{chr(code)}."):
            assert by_word(text) == whole(text), hex(code)


def test_token_counts_fill_and_use_the_cache(spark, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    count = load_counter(path)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*TEXTS, *TEXTS])], "doc_id long, text string, digest string")
    cache = posixpath.join(run_dir(spark, "token-cache-test"), "cache")
    want = {(i, len((t or "").encode()), n := count(t or ""), n > 4096) for i, t in enumerate([*TEXTS, *TEXTS])}
    assert {tuple(r) for r in count_tokens(docs, "doc_id", "text", path, cache).collect()} == want
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for t in TEXTS})
    assert {tuple(r) for r in count_tokens(docs, "doc_id", "text", path, cache).collect()} == want
    assert spark.read.parquet(cache).count() == stored
    with pytest.raises(ValueError):
        load_counter("vocabulary.txt")


def drawn(spark, supply, weights, **options):
    """Tokens drawn by leaf from texts of 10 words."""
    rows, key = [], 0
    for (domain, source), n in supply.items():
        for _ in range(n):
            rows.append((key, domain, source, "w " * 9 + "w"))
            key += 1
    rows += [(-1, "a", "x", None), (-2, None, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, source string, text string")
    levels = {"domain": F.col("domain"), "source": F.col("source")}
    mixed = mix_sources(docs, "doc_id", "text", levels, weights, **options)
    assert mixed.where("doc_id < 0").count() == 0
    repeats = mixed.groupBy("doc_id", "mix_epoch").count().where("count > 1").count()
    assert repeats == 0
    return {(r[0], r[1]): r[2] for r in mixed.groupBy("domain", "source").agg(F.sum("mix_tokens")).collect()}


def test_shortage_goes_to_siblings_first(spark):
    supply = {("a", "x"): 10, ("a", "y"): 400, ("b", "z"): 400}
    got = drawn(spark, supply, {"domain": {"a": 1, "b": 1}, "source": {}}, total=4000, max_epochs=2)
    assert got == {("a", "x"): 200, ("a", "y"): 1800, ("b", "z"): 2000}


def test_shortage_of_a_whole_branch_goes_to_its_siblings(spark):
    supply = {("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 400, (None, "z"): 5}
    got = drawn(spark, supply, {"domain": {"a": 3, "b": 1, "(none)": 0}, "source": {}}, total=2000, max_epochs=2)
    assert got == {("a", "x"): 200, ("a", "y"): 400, ("b", "z"): 1400}


def test_budget_beyond_all_text_uses_every_epoch(spark):
    got = drawn(spark, {("a", "x"): 3, ("b", "y"): 4}, {"domain": {}, "source": {}}, total=1e6, max_epochs=3)
    assert got == {("a", "x"): 90, ("b", "y"): 120}
    assert drawn(spark, {}, {"domain": {}, "source": {}}) == {}
