"""Encoding by pieces, token-id files and packing against plain encoding of whole texts."""

import os

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import packing, spans, storage, tokencount, tokenfile, tokens

# made-up texts with runs of white space, wide spaces, accents, contractions and a special token's name
TEXTS = ["", None, "  a  b", "a\n b\t\tc  ", "é   b", "don't stop.Now... I'm é! é. É.", "<|x|> a", "é , ́x ÀÉ ß Σας ΣΑΣ.", "日本 語。 a",
         "x" * 3000, "     y", "\n\n", "12 3.5 a1 1a.", "a\u0085 b", "the cat, the dog. " * 700, "same words", "same words"]
VOCABULARIES = [("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(name, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path(name)).encode(text or "", add_special_tokens=False).ids


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, start string").repartition(3)


@pytest.mark.parametrize("name, lower_case", VOCABULARIES)
def test_pieces_give_the_ids_of_whole_texts(name, lower_case):
    encoder = tokens.PieceEncoder(path(name), lower_case)
    for limit in (10, 1 << 20):
        for first, stop, raw, offsets in spans.text_blocks(pa.array(TEXTS), limit):
            ids, counts = encoder.encode(raw, offsets)
            assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [plain_ids(name, t) for t in TEXTS[first:stop]]


def test_packed_pieces_cover_every_id_once(spark):
    rows = packing.pack(documents(spark), path("byte_bpe_50k.json"), end_id=0, window=64).collect()
    found, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length > 0
        found.setdefault(r.doc_id, {})[r.start] = ids.tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        assert sum((found[i][s] for s in sorted(found[i])), []) == [*plain_ids("byte_bpe_50k.json", text), 0]
        assert np.cumsum([0, *(len(found[i][s]) for s in sorted(found[i]))])[:-1].tolist() == sorted(found[i])
    totals = [sum(n for _, n in s) for s in sequences.values()]
    assert all(np.cumsum([0, *(n for _, n in sorted(s))])[:-1].tolist() == [o for o, _ in sorted(s)] for s in sequences.values())
    assert max(totals) == 64 and sum(t < 64 for t in totals) <= 3  # one open sequence a task


def test_combinations_fill_the_window_and_match_the_histogram():
    lengths = np.repeat([40, 24, 10, 54, 32], [30, 30, 20, 20, 11])
    filled, left = packing.plan(lengths, 64)
    assert all(sum(lengths[g]) == 64 for g in filled)
    assert sorted([*sum(filled, []), *left]) == list(range(len(lengths))) and len(left) <= 5


def test_token_files_round_trip_and_single_access(spark):
    folder = tokenfile.write(documents(spark), path("word_bpe_49k.json"), end_id=1, lower_case=True)
    rows = {r.doc_id: r for r in tokenfile.read(spark, folder).collect()}
    at = 0
    for i, text in enumerate(TEXTS):
        ids = [*plain_ids("word_bpe_49k.json", text), 1]
        assert (rows[i].start, rows[i].n_tokens, np.frombuffer(rows[i].ids, "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)
    files, root = storage.open_folder(folder)
    name = spark.read.parquet(f"{folder}/files").first().file
    dictionary = files.open_input_stream(f"{root}/dictionary").read()
    reader = tokenfile.Reader(files.open_input_file(f"{root}/{name}"), dictionary)
    assert reader.ids(0).tolist() == [*plain_ids("word_bpe_49k.json", TEXTS[reader.docs[0]]), 1]
    with pytest.raises(ValueError, match="another dictionary"):
        tokenfile.Reader(files.open_input_file(f"{root}/{name}"), b"other")


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack(empty, path("byte_bpe_50k.json"), end_id=0).count() == 0
    assert tokenfile.read(spark, tokenfile.write(empty, path("word_bpe_49k.json"), end_id=1, lower_case=True)).count() == 0


def test_token_counts_match_the_library(spark):
    rng = np.random.default_rng(4)
    parts = [*"aaabcdeE  \n\t.,!'s12é\u3000\x1c\x85日́", " the", "<|endoftext|>", "'ll", " "]
    drawn = ["".join(rng.choice(parts, size=n)) for n in rng.integers(1, 60, 2000)]
    letters = "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), size=30_000))
    texts = [*TEXTS, "a" * 1001, "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", letters, *drawn]
    frame = documents(spark, texts)
    found = dict(frame.select("doc_id", tokencount.token_count(frame.text, path("byte_bpe_50k.json"))).collect())
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    assert found == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_equal_pairs_are_merged_from_the_left():
    counter = tokencount.TokenCounter(path("byte_bpe_50k.json"))
    a = counter.symbols[ord("a")]
    assert counter.merged_sizes(np.full(7, a), np.array([1, 2, 4])).tolist() == [len(plain_ids("byte_bpe_50k.json", "a" * n)) for n in (1, 2, 4)]
