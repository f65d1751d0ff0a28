"""Token ids of texts with a public tokenizer's file, fast enough for whole corpora.

Byte-level and word-level BPE tokenizers never merge across the start of a
run of white space, nor between a letter and a punctuation mark after it
(but for apostrophes), nor between a line break and a letter.  So a text's
ids are those of its chunks (white space and a word, or punctuation) one
after another.  Most chunks recur: Arrow cuts the texts at spaces and numbers
the distinct pieces, and only pieces not met before reach the tokenizer.
Words of plain letters go straight to its BPE model, since normalizing and
splitting them would take longer than the merges.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Unicode white space, as the tokenizers' own split patterns read it.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_WORD = f"{_LETTER}+(?=[!-&(-/:-@[-`{{-~{_WHITE}]|\\Z)|[^{_WHITE}]+"
_PLAIN = re.compile(f" ?{_LETTER}+").fullmatch

SLICE_BYTES = 3_000_000  # text to encode at a time: the more, the fewer distinct chunks per word


class ChunkEncoder:
    """Encodes texts with a tokenizer file, remembering up to ``remember`` chunks.

    For tokenizers that split text at white space before merging (byte-level
    and word-level BPE).  A text that holds the string of a special token, such
    as an end mark, goes to the tokenizer whole and gets what that gives.
    """

    def __init__(self, path: str, remember: int = 700_000):
        # Spark runs a task per core; threads of the tokenizer's own would only compete with them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._special_tokens = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = Tokenizer.from_file(path)  # for texts with special tokens; looking for them in every chunk takes time
        self._tokenizer.encode_special_tokens = True
        plain = functools.partial(self._tokenizer.encode, add_special_tokens=False)
        self._drops_white_space = not plain(" \n").ids
        self._folds_case = plain("Aa Bb").ids == plain("aa bb").ids
        self._chunks = re.compile(_WORD if self._drops_white_space else f"\\n(?={_LETTER})|[{_WHITE}]*(?:{_WORD})|[{_WHITE}]+").findall
        self._read_as = self._plain_words()
        self._known: dict[str, bytes] = {}
        self._remember = remember
        self._passed = 0  # pieces learned and dropped again since the memory was full

    def _plain_words(self) -> dict[int, str] | None:
        """What the model reads for each letter and for the space before a word; None if words of letters may be cut."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer

        def split(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return [part for part, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

        letters = re.findall(_LETTER, bytes(range(256)).decode("latin-1"))
        read = {ord(letter): "".join(split(letter)) for letter in letters}
        read[ord(" ")] = "".join(split(" a")).removesuffix("a")
        words = ["".join(letters + letters[::-1]), " " + "".join(letters)]
        return read if all(split(word) == [word.translate(read)] for word in words) else None

    def _encode_chunks(self, chunks: list[str]) -> Iterator[tuple[str, bytes]]:
        plain = list(filter(_PLAIN, chunks)) if self._read_as else []
        tokenize = self._tokenizer.model.tokenize
        for chunk, word in zip(plain, "\n".join(plain).translate(self._read_as or {}).split("\n")):
            yield chunk, array("I", [token.id for token in tokenize(word)]).tobytes()
        others = list(itertools.filterfalse(_PLAIN, chunks)) if self._read_as else chunks
        for chunk, encoding in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            yield chunk, array("I", encoding.ids).tobytes()

    def _pieces(self, texts: pa.Array) -> tuple[pa.ListArray, list[str]]:
        """Each text cut before its spaces, where that can't change its ids; and those with special tokens, left whole."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        special = np.zeros(len(texts), bool)
        for token in self._special_tokens:
            special |= np.asarray(pc.match_substring(texts, token, ignore_case=True))
        cut = self._cut(pc.if_else(pa.array(special), "", texts))
        if not special.any():
            return cut, []
        marked = texts.filter(pa.array(special))
        mask = np.zeros(len(cut.flatten()), bool)
        mask[np.asarray(cut.offsets)[:-1][special]] = True
        return pa.ListArray.from_arrays(cut.offsets, pc.replace_with_mask(cut.flatten(), mask, marked)), marked.to_pylist()

    def _cut(self, texts: pa.Array) -> pa.ListArray:
        if self._folds_case:
            texts = pc.ascii_lower(texts)
        if self._drops_white_space:
            return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        # A space after other white space isn't always the start of a chunk: such texts stay whole.
        whole = pc.match_substring_regex(texts, "[\\s\\x0b\\x1c-\\x1f\\x85\\p{Z}] ")
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        offsets, flat = cut.offsets, cut.flatten()
        first = np.zeros(len(flat), bool)
        first[np.asarray(offsets)[:-1]] = True
        flat = pc.binary_join_element_wise(pc.if_else(pa.array(first), "", " "), flat, "")
        if pc.any(whole).as_py():
            at = np.asarray(offsets)[:-1][np.asarray(whole)]
            mask = np.zeros(len(flat), bool)
            mask[at] = True
            flat = pc.replace_with_mask(flat, pa.array(mask), texts.filter(whole))
        return pa.ListArray.from_arrays(offsets, flat)

    def _learn(self, pieces: list[str]) -> None:
        parts = {piece: self._chunks(piece) for piece in itertools.filterfalse(_PLAIN, pieces)}
        chunks = set(filter(_PLAIN, pieces)).union(*parts.values()).difference(self._known)
        self._known.update(self._encode_chunks(list(chunks)))
        self._known.update(
            (piece, b"".join(map(self._known.__getitem__, own))) for piece, own in parts.items() if own != [piece]
        )

    def _forget(self, new: list[str]) -> None:
        """Full: keep the early, frequent pieces, until the corpus has moved on from them."""
        self._passed += len(new)
        if self._passed > 2 * self._remember:
            self._known, self._passed = {}, 0
        for piece in new:
            self._known.pop(piece, None)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and where each text begins in it (with the end at last).

        A null text has none.  ``end_id`` is appended to every text.
        """
        if len(texts) == 0:
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        pieces, marked = self._pieces(texts)
        self._known.update((t, array("I", self._whole.encode(t, add_special_tokens=False).ids).tobytes()) for t in marked)
        numbered = pieces.flatten().dictionary_encode()
        codes, distinct = np.asarray(numbered.indices), numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, distinct))
        new = [piece for piece, own in zip(distinct, ids) if own is None]
        self._learn(new)
        ids = [own or self._known[piece] for piece, own in zip(distinct, ids)]
        for text in set(marked):
            del self._known[text]
        if len(self._known) > self._remember:
            self._forget(new)

        pool = np.frombuffer(b"".join(ids), "<u4")
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(lengths) - lengths
        of_piece = lengths[codes]
        ends = np.concatenate(([0], np.cumsum(of_piece)))
        values = pool[np.repeat(starts[codes] - ends[:-1], of_piece) + np.arange(ends[-1])]
        bounds = ends[np.asarray(pieces.offsets)]
        if end_id is not None:
            values = np.insert(values, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
        return values, bounds


@functools.cache
def encoder(path: str) -> ChunkEncoder:
    """This process's encoder for a tokenizer file; tasks that share a worker share its memory."""
    return ChunkEncoder(path)
