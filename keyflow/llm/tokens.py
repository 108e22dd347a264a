"""Token ids of whole texts, exactly as the tokenizer file gives them.

A byte-level tokenizer always starts a new token in certain places, such as before
a space that is followed by other than white space, or between a letter and a comma.
Texts are cut there, each distinct piece is looked up once, and a text's ids are its
pieces' ids joined.  New pieces of Latin letters are words that the tokenizer does
not cut, so its model encodes them directly, many at a time.  A Python worker keeps
the tokenizer and the pieces from task to task.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Distinct pieces that a worker remembers as recent, a few hundred bytes each.  Beyond, those not met since are forgotten next time.
REMEMBERED = 3 << 18
#: Latin letters, perhaps behind a space.
WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
#: Words that the model gets in one text.
TOGETHER = 64


def byte_characters() -> dict[int, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others follow from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (x for x in range(256) if x not in printable)
    return {x: 256 + k for k, x in enumerate(others)}


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file below ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_table(*ranges: tuple[int, int]) -> bytes:
    """For each byte 1 if it is in one of these ranges, ends included, else 0."""
    return bytes(any(a <= x <= b for a, b in ranges) for x in range(256))


LETTER = byte_table((65, 90), (97, 122))
#: ASCII digits and punctuation but for the apostrophe, which may belong to the letters behind it.
MARK = byte_table((33, 38), (40, 64), (91, 96), (123, 126))
BREAK = byte_table((9, 13))
#: First bytes of characters that are never white space.
SOLID = byte_table((33, 126), (0xC3, 0xE0), (0xE4, 0xF4))
#: First bytes of two-byte Latin letters; among these only × and ÷, which end in the bytes of TIMES, are none.
LATIN, TIMES = byte_table((0xC3, 0xC8)), byte_table((0x97, 0x97), (0xB7, 0xB7))


def piece_starts(data: bytes, bounds: np.ndarray) -> np.ndarray:
    """Where pieces start in UTF-8 texts that stand one behind another between ``bounds``.

    Each is a place where the tokenizer starts a new token and which does not change
    the tokens before it.  Some such places are left out, which only makes pieces longer.
    """
    solid, line_break, mark, ascii_letter, latin, times = (
        np.frombuffer(data.translate(x), bool) for x in (SOLID, BREAK, MARK, LETTER, LATIN, TIMES))
    values = np.frombuffer(data, np.uint8)
    latin = latin & ~np.append(times[1:], False)
    letter = ascii_letter | latin
    letter[1:] |= latin[:-1]
    before_solid = np.append(solid[1:], False)
    before_solid[bounds[1:][bounds[1:] > 0] - 1] = False  # the end of a text
    start = (line_break | (values == 32)) & before_solid
    start[1:] |= (line_break[:-1] & solid[1:]) | (letter[:-1] & (~letter & (values < 128))[1:]) | (mark[:-1] & letter[1:])
    start[bounds[:-1][bounds[:-1] < len(data)]] = True
    return np.flatnonzero(start)


def separator(tokenizer: object) -> tuple[str, int] | None:
    """A control character, with its id, that a byte-level tokenizer merges with no other.

    Words on both sides of it get the ids that each has alone.  There is none if
    the vocabulary merges control characters or its model takes known words as they are.
    """
    if getattr(tokenizer.model, "ignore_merges", False) or getattr(tokenizer.model, "dropout", None):
        return None
    vocabulary, spelled = tokenizer.get_vocab(with_added_tokens=False), byte_characters()
    merged = set().union(*(x for x in vocabulary if len(x) > 1))
    free = (k for k in range(9) if chr(spelled[k]) in vocabulary and chr(spelled[k]) not in merged)
    return next(((chr(k), vocabulary[chr(spelled[k])]) for k in free), None)


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[Sequence[str | None]], list[bytes]]:
    """An encoder of texts to ids, each as little-endian unsigned 32-bit integers.

    ``definition`` is the content of a byte-level tokenizer file.  No special
    token is added, and the names of special tokens in a text are plain text.
    A null text has no ids.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    model = Tokenizer(tokenizer.model)
    model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    recent: dict[bytes, bytes] = {}
    older: dict[bytes, bytes] = {}
    between = separator(tokenizer)

    def word_ids(words: list[str]) -> Iterator[bytes]:
        """Ids of words that the tokenizer does not cut."""
        mark, mark_id = between
        groups = [mark.join([*words[k:k + TOGETHER], ""]) for k in range(0, len(words), TOGETHER)]
        for encoding in model.encode_batch_fast(groups, add_special_tokens=False):
            ids = np.array(encoding.ids, "<u4")
            data, at = ids.tobytes(), 0
            for end in (np.flatnonzero(ids == mark_id) * 4).tolist():
                yield data[at:end]
                at = end + 4

    def piece_ids(pieces: list[bytes]) -> list[bytes]:
        """Ids of distinct pieces, from memory or else from the tokenizer."""
        nonlocal recent, older
        if len(recent) > REMEMBERED:
            recent, older = {}, recent
        ids = list(map(recent.get, pieces))
        words, other = {}, {}
        for k in [k for k, x in enumerate(ids) if x is None]:
            piece = pieces[k]
            if (known := older.get(piece)) is not None:
                ids[k] = recent[piece] = known
            else:
                text = piece.decode()
                (words if between and WORD.fullmatch(text) else other)[k] = text
        found = tokenizer.encode_batch_fast(list(other.values()), add_special_tokens=False)
        for new, new_ids in ((words, word_ids(list(words.values()))), (other, (array("I", x.ids).tobytes() for x in found))):
            for k, x in zip(new, new_ids, strict=True):
                ids[k] = recent[pieces[k]] = x
        return ids

    def encode(texts: Sequence[str | None]) -> list[bytes]:
        encoded = [(x or "").encode() for x in texts]
        bounds = np.cumsum([0, *map(len, encoded)])
        data = b"".join(encoded)
        if not data:
            return encoded
        starts = piece_starts(data, bounds)
        offsets = np.append(starts, len(data))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        distinct = pieces.dictionary_encode()
        number = distinct.indices.to_numpy()
        ids = piece_ids(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        size = sizes[number]
        ends = np.append(0, np.cumsum(size))
        places = np.repeat((np.cumsum(sizes) - sizes)[number] - ends[:-1], size) + np.arange(ends[-1])
        joined = np.frombuffer(b"".join(ids), "<u4")[places].tobytes()
        bounds = (ends[np.searchsorted(starts, bounds)] * 4).tolist()
        return [joined[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    return encode


def in_groups(texts: Sequence[str | None], characters: int = 1 << 21) -> list[slice]:
    """Slices of consecutive texts with about so many characters together."""
    slices, first, size = [], 0, 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= characters:
            slices.append(slice(first, k + 1))
            first, size = k + 1, 0
    return slices + [slice(first, len(texts))] * (first < len(texts))
