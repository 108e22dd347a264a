"""Token ids, packing and token files: exact round trips against the tokenizer itself."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyflow.llm import binpacking, packing, simple8b, token_files, tokens
from keyflow.llm.tokens import text_encoder, tokenizer_file


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_give_the_ids_of_whole_texts(ids_of, odd_texts):
    with open(tokenizer_file(), encoding="utf-8") as file:
        encode = text_encoder(file.read())
    texts = [*odd_texts, "a   b \n c", " it's <|endoftext|> 12", "\n\n  a", "x　y\u0085 z"]
    assert [np.frombuffer(x, "<u4").tolist() for x in encode(texts)] == [ids_of(x) for x in texts]


def test_texts_are_cut_into_words_whatever_stands_beside_them():
    texts = [x.encode() for x in ("One, été.\nTwo  (été) one's ", "", " ×, two\n\nOne")]
    data, bounds = b"".join(texts), np.cumsum([0, *map(len, texts)])
    starts = tokens.piece_starts(data, bounds).tolist()
    assert [data[a:b].decode() for a, b in zip(starts, [*starts[1:], len(data)], strict=True)] == [
        "One", ",", " été", ".", "\n", "Two", " ", " (", "été", ")", " one", "'s", " ", " ×,", " two", "\n", "\n", "One"]


def test_cuts_keep_the_ids_of_random_texts(ids_of):
    with open(tokenizer_file(), encoding="utf-8") as file:
        encode = text_encoder(file.read())
    random = np.random.default_rng(3)
    parts = [*"abst  \n\n\t\r.,'’3é×÷\x00\x01\x1c\x85\u00a0\u2003\u3000\u0301ɏɐ“中😀Ж-(", "'s", "'ll", " the", ".\n", "\n\n"]
    texts = ["".join(random.choice(parts, random.integers(12))) for _ in range(3000)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encode(texts)] == [ids_of(x) for x in texts]


def test_pieces_are_remembered_between_tasks_and_forgotten_when_many(ids_of, monkeypatch):
    with open(tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    assert text_encoder(definition) is text_encoder(definition)
    monkeypatch.setattr(tokens, "REMEMBERED", 5)
    encode = text_encoder.__wrapped__(definition)
    for text in ("one, two\nthree été. four", "one, five six seven", "one, two eight\x00 a\x01b nine\x00ten", "four one, été."):
        assert np.frombuffer(encode([text])[0], "<u4").tolist() == ids_of(text)


@pytest.mark.parametrize("size", [0, 1, 7, 5000])
def test_simple8b_round_trip(size):
    random = np.random.default_rng(size)
    values = random.integers(0, 1 << 63, size, dtype=np.uint64) >> random.integers(0, 64, size).astype(np.uint64)
    values[size // 4:size // 2] = 0
    values[-1:] = np.uint64(2**64 - 1)
    words, escapes = simple8b.encode(values)
    assert np.array_equal(simple8b.decode(words, escapes), values)


@pytest.mark.parametrize("capacity, counts", [
    (10, {7: 3, 3: 3, 5: 2}), (10, {6: 5, 5: 1}), (100, {34: 9, 33: 20, 51: 4, 2: 7}), (12, {12: 4}), (9, {}), (20, {11: 2, 7: 2, 6: 2, 3: 4})])
def test_bins_hold_every_item_and_match_exhaustive_search(capacity, counts):
    items = np.zeros(capacity + 1, np.int64)
    for length, number in counts.items():
        items[length] = number
    packed, held = binpacking.pack(items, capacity), np.zeros(capacity + 1, np.int64)
    for lengths, times in packed:
        assert sum(lengths) <= capacity
        np.add.at(held, list(lengths), times)
    assert np.array_equal(held, items)
    bins = sum(times for _, times in packed)
    assert bins >= binpacking.least_bins(items, capacity)
    if items.sum() <= 12:
        assert bins == fewest([x for x, n in counts.items() for _ in range(n)], capacity)


def fewest(items, capacity):
    """The least number of bins, by trying every place for every item."""
    best = len(items)

    def place(k, spaces):
        nonlocal best
        if len(spaces) >= best:
            return
        if k == len(items):
            best = len(spaces)
            return
        for space in set(spaces):
            if items[k] <= space:
                place(k + 1, sorted([*spaces[:(at := spaces.index(space))], *spaces[at + 1:], space - items[k]]))
        place(k + 1, sorted([*spaces, capacity - items[k]]))

    items = sorted(items, reverse=True)
    place(0, [])
    return best


def test_packed_pieces_rebuild_every_document(make_documents, odd_texts, ids_of):
    texts = odd_texts[:60] + ["one two three " * n for n in range(1, 900, 70)]
    rows = packing.packed_documents(make_documents(texts), tokenizer_file()).collect()
    ids = {k: [*ids_of(x), 2] for k, x in enumerate(texts, 1)}
    ends, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == ends.get(r.doc_id, 0)
        assert r.length == 1024 or r.piece == 0 and r.length < 1024
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.doc_id][r.start:r.start + r.length]
        ends[r.doc_id] = r.start + r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ends == {k: len(x) for k, x in ids.items()}
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.02 * sum(map(len, ids.values())) / 1024 + 1


def test_packing_of_a_table_has_checksums_of_the_ids(spark, tmp_path, make_documents, ids_of):
    texts = ["a b c", None, "one two three " * 900]
    make_documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = packing.document_packing(spark, str(tmp_path)).collect()
    assert sum(r.length for r in rows) == sum(len(ids_of(x)) + 1 for x in texts)
    assert all(checksum([*ids_of(texts[r.doc_id - 1]), 2][r.start:r.start + r.length]) == r.ids_crc32 for r in rows)


def test_repeated_documents_are_packed_each_for_itself(make_documents):
    documents = make_documents(["a b c"])
    rows = packing.packed_documents(documents.unionAll(documents).unionAll(documents), tokenizer_file()).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 3


def test_token_files_read_back(spark, tmp_path, make_documents, odd_texts, ids_of):
    texts = odd_texts[:80]
    token_files.write_tokens(make_documents(texts).orderBy("text"), tokenizer_file(), str(tmp_path / "tokens"))
    rows = sorted(token_files.token_index(spark, str(tmp_path / "tokens")).collect())
    at = 0
    for r, text in zip(rows, texts, strict=True):
        ids = [*ids_of(text), 0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), checksum(ids))
        at += len(ids)


def test_no_documents(spark, tmp_path, make_documents):
    none = make_documents(["x"]).where("false")
    assert packing.packed_documents(none, tokenizer_file()).collect() == []
    token_files.write_tokens(none, tokenizer_file(), str(tmp_path / "none"))
    assert token_files.token_index(spark, str(tmp_path / "none")).collect() == []
