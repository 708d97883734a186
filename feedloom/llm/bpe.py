"""Byte-level BPE over numpy arrays: vocabulary, pre-tokens, and merging many sequences at once."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import PreTokenizer

from feedloom.llm.batches import offsets_of, take_ragged

NO_RANK = np.iinfo(np.int64).max
# Code points below this kept their letter and number classes in all Unicode versions in use.
SETTLED = "ɐ"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LAST_SPACE = regex.compile(r" (?=\S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer's file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it is visible in Latin-1, else 256 onward."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b if b in visible else 256 + hidden.index(b)) for b in range(256)]


class ByteBPE:
    """The tables of one byte-level BPE vocabulary, given as the text of its JSON file."""

    def __init__(self, text: str):
        data = json.loads(text)
        vocab = data["model"]["vocab"]
        symbols = byte_symbols()
        self.text = text
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.first = np.array([vocab[s] for s in symbols], np.int64)
        end = data["model"].get("end_of_word_suffix") or ""
        self.last = np.array([vocab[s + end] for s in symbols], np.int64)  # of the byte that ends a word
        self.width = max([*vocab.values(), *self.special.values()]) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        back = {s: b for b, s in enumerate(symbols)}
        self.token_bytes = [b""] * self.width
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(back[c] for c in token) if all(c in back for c in token) else token.encode()
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()

    @cached_property
    def splitter(self) -> PreTokenizer:
        """Cuts text with characters that ``WORDS`` may class otherwise. It is made when such text comes."""
        return Tokenizer.from_str(self.text).pre_tokenizer

    def parts(self, text: str) -> list[tuple[str, int | None]]:
        """The text between special tokens, and the special tokens with their ids."""
        if self.special_pattern is None or not any(s in text for s in self.special):
            return [(text, None)]
        return [(p, self.special.get(p)) for p in self.special_pattern.split(text) if p]

    def pre_tokens(self, piece: str) -> list[bytes]:
        if not piece or max(piece) < SETTLED:
            return [w.encode() for w in WORDS.findall(piece)]
        return [piece[a:b].encode() for _, (a, b) in self.splitter.pre_tokenize_str(piece)]

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each word.

        All words advance together: a step finds each word's lowest-rank pair and joins every
        occurrence of it. A pair made by a merge ranks after that merge, so the result is that of
        merging one pair at a time. Words without a known pair leave the work.
        """
        if not any(words):
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        lengths = np.array([len(w) for w in words], np.int64)
        text = np.frombuffer(b"".join(words), np.uint8)
        ids, ends = self.first[text], np.cumsum(lengths)[lengths > 0] - 1
        ids[ends] = self.last[text[ends]]
        word = np.repeat(np.arange(len(words)), lengths)
        counts, done = lengths.copy(), []
        place = np.arange(len(ids))
        rank = np.full(len(ids), NO_RANK)  # of each symbol with the next one of its word
        fresh = np.flatnonzero(word[:-1] == word[1:])
        while len(ids):
            rank[fresh] = self.rank_of(ids[fresh], ids[fresh + 1])
            heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.r_[heads, len(ids)]))
            live = best != NO_RANK
            if not live.all():
                done.append((place[~live], ids[~live]))
                ids, word, place, rank, best = (x[live] for x in (ids, word, place, rank, best))
                if not len(ids):
                    break
            join = rank == best
            if (join[1:] & join[:-1]).any():  # of overlapping pairs, as in "aaa", every second one from the left
                at = np.arange(len(join))
                run_start = np.maximum.accumulate(np.where(join & ~np.r_[False, join[:-1]], at, 0))
                join &= (at - run_start) % 2 == 0
            ids[join] = self.merged[rank[join]]
            gone = np.r_[False, join[:-1]]
            counts -= np.bincount(word[gone], minlength=len(words))
            stays = ~gone
            ids, word, place, rank, join = (x[stays] for x in (ids, word, place, rank, join))
            touched = join | np.r_[join[1:], False]
            rank[touched] = NO_RANK
            fresh = np.flatnonzero(touched[:-1] & (word[:-1] == word[1:]))
        done.append((place, ids))
        places, values = (np.concatenate(x) for x in zip(*done))
        return values[np.argsort(places)], counts


@lru_cache(maxsize=2)
def load(text: str) -> ByteBPE:
    """The tables of a vocabulary, built once per Python worker."""
    return ByteBPE(text)


def encode_pieces(tables: ByteBPE, new: list) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pieces in one array, and the number of ids of each piece."""
    distinct: dict[bytes, int] = {}
    words = [[distinct.setdefault(w, len(distinct)) for w in ([p] if isinstance(p, int) else tables.pre_tokens(text_of(p)))] for p in new]
    plain = [w for w in distinct if not isinstance(w, int)]
    ids, counts = tables.merge(plain)
    lengths = np.ones(len(distinct), np.int64)
    starts = np.zeros(len(distinct), np.int64)
    at = np.array([distinct[w] for w in plain], np.int64)
    lengths[at], starts[at] = counts, offsets_of(counts)[:-1]
    special = [w for w in distinct if isinstance(w, int)]
    starts[[distinct[w] for w in special]] = len(ids) + np.arange(len(special))
    flat = np.array([w for ws in words for w in ws], np.int64)
    ends = offsets_of(lengths[flat])[offsets_of([len(ws) for ws in words])]
    return take_ragged(np.concatenate([ids, np.array(special, np.int64)]), starts, lengths, flat), np.diff(ends)


def pieces(text: str) -> list[str]:
    """The text cut before each space that a non-space follows; no pre-token crosses such a cut.

    Each piece but the first has lost that space.
    """
    return LAST_SPACE.split(text) if "  " in text else text.split(" ")


class Pieces(dict):
    """Numbers distinct pieces from 0 and lists new ones, so that each is encoded once.

    When more than ``limit`` pieces are held, ``trim`` forgets all.
    """

    def __init__(self, limit: int = 0):
        super().__init__()
        self.limit, self.new = limit, []

    def __missing__(self, piece) -> int:
        number = self[piece] = len(self)
        self.new.append(piece)
        return number

    def take_new(self) -> list:
        new, self.new = self.new, []
        return new

    def trim(self) -> bool:
        if len(self) > self.limit:
            self.clear()
            return True
        return False

    def numbers(self, text: str, parts: Callable[[str], list[tuple[str, int | None]]]) -> np.ndarray:
        """The numbers of a text's pieces, in order. A piece is a string with its leading space
        dropped, a tuple holding a string that no space precedes, or a special token's id."""
        out = []
        for part, special in parts(text):
            if special is not None:
                out.append(self[special])
                continue
            first, *rest = pieces(part)
            out.append(self[(first,)])
            out.extend(map(self.__getitem__, rest))
        return np.array(out, np.int64)


def text_of(piece) -> str:
    return piece[0] if isinstance(piece, tuple) else " " + piece
