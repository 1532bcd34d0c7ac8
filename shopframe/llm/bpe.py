"""Byte-pair encoding and decoding of whole texts with a public tokenizer's vocabulary.

Distinct words are encoded together as a trie: sorted words are walked depth-first
and every node keeps the last token of its prefix's encoding, so that a prefix which
many words share is encoded once. A prefix's encoding is that of a shorter prefix
plus its last token; the last token is the one that merging would keep next to the
shorter prefix's own last token.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shopframe.llm.words import schema_with

#: Encoded words that a Python worker remembers, about 100 MB; then it starts afresh.
REMEMBERED = 400_000

#: Prefixes of words with more letters are encoded from the shortest up, to keep recursion shallow.
DEEP = 500


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encodes words; built from a tokenizer file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        #: Each token's id (little-endian, 32 bits) and its decoded form with the space that follows it.
        self.tokens = {t: (i.to_bytes(4, "little"), f"{t} ".encode()) for t, i in {**self.ids, **special}.items()}
        #: No word holds both letters and signs, so none looks like a special token.
        self.special = {t: self.tokens[t] for t in special}
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.any_special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.longest = max(len(t.removesuffix(self.suffix)) for t in self.ids)
        self.letter_table = {b: c for b, c in enumerate(byte_letters()) if chr(b) != c}
        #: The merge that makes a token: rank and parts.
        self.made: dict[str, tuple[int, str, str]] = {}
        for (a, b), rank in self.ranks.items():
            self.made.setdefault(a + b, (rank, a, b))
        self.whole: dict[str, bool] = {}
        self.edges: tuple[dict, dict] = {}, {}
        self.keeps: dict[tuple[str, str], bool] = {}
        self.codes = dict(self.special)

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply merges by rank until none fits: the definition of the encoding."""
        while len(symbols) > 1:
            rank, i = min((self.ranks.get(p, 1 << 60), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if rank == 1 << 60:
                break
            symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2 :]]
        return symbols

    def symbols(self, token: str) -> list[str]:
        body = token.removesuffix(self.suffix) if len(token) > len(self.suffix) else token
        return [*body[:-1], body[-1] + token[len(body) :]]

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """Tokens at the first (0) or last (1) place while ``token`` forms, with the rank that ends each."""
        if (found := self.edges[side].get(token)) is None:
            found, part = [(token, 1 << 60)], token
            while part in self.made:
                rank, *parts = self.made[part]
                part = parts[side]
                found.append((part, rank))
            self.edges[side][token] = found
        return found

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether two tokens side by side (or one, if ``left`` is empty) are their own encoding.

        Merges run by rank, so one across the border happens if it outranks those that
        use up its two parts; of equal ranks the left one runs first.
        """
        if (known := self.whole.get(right)) is None:
            known = self.whole[right] = self.merged(self.symbols(right)) == [right]
        if known and left:
            for a, a_ends in self.edge(left, 1):
                for b, b_ends in self.edge(right, 0):
                    rank = self.ranks.get((a, b))
                    if rank is not None and rank < a_ends and rank <= b_ends:
                        known = False
        if len(self.keeps) > 4 * REMEMBERED:
            self.keeps.clear()
        self.keeps[left, right] = known
        return known

    def last_token(self, closed: str, end: int, stop: int, last: list[str | None]) -> str:
        """The last token of ``closed[:stop]``, whose letters end at ``end``.

        ``last`` holds those of shorter prefixes; missing ones are found on the way.
        """
        tokens, keeps = self.tokens, self.keeps
        for start in range(max(0, end - self.longest), end):
            token = closed[start:stop]
            if token in tokens:
                before = last[start]
                if before is None:
                    before = last[start] = self.last_token(closed, start, start, last)
                known = keeps.get((before, token))
                if known or known is None and self.stay_apart(before, token):
                    return token
        raise ValueError(f"no token ends {closed[:end]!r}")

    def encode_words(self, words: dict[str, str]) -> None:
        """Encode distinct words, given with their byte letters, by one depth-first walk over their trie."""
        tokens, suffix, codes = self.tokens, self.suffix, self.codes
        before, last = "", [""]
        for word, letters in sorted(words.items(), key=itemgetter(1)):
            shared = 0
            for a, b in zip(before, letters):
                if a != b:
                    break
                shared += 1
            size = len(letters)
            del last[shared + 1 :]
            last += [None] * (size - shared)
            closed = letters + suffix
            if size > DEEP:
                for end in range(shared + 1, size):
                    last[end] = last[end] or self.last_token(closed, end, end, last)
            token = self.last_token(closed, size, len(closed), last)
            found, at = [tokens[token]], len(closed) - len(token)
            while at:
                found.append(tokens[last[at]])
                at -= len(last[at])
            codes[word] = b"".join([t[0] for t in found[::-1]]), b"".join([t[1] for t in found[::-1]])
            before = letters

    def split(self, text: str) -> list[str]:
        """The text's words, lower-cased character by character (``str.lower`` looks at a sigma's neighbours)."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        return self.words.findall("".join(map(str.lower, text)) if "\u03a3" in text else text.lower())

    def letters(self, word: str) -> str:
        """The word's UTF-8 bytes as the vocabulary's letters."""
        return word if word.isascii() and word.isalnum() else word.encode().decode("latin-1").translate(self.letter_table)

    def encode_texts(self, texts: list[str]) -> Iterator[tuple[int, bytes, bytes]]:
        """Number of tokens, ids as little-endian 32-bit integers, and decoded text."""
        rows = []
        for text in texts:
            row, at = [], 0
            if "<|" in text:
                for m in self.any_special.finditer(text):
                    row += [*self.split(text[at : m.start()]), m[0]]
                    at = m.end()
            rows.append(row + self.split(text[at:]))
        if len(self.codes) > REMEMBERED:
            self.codes = dict(self.special)
        codes = self.codes
        self.encode_words({w: self.letters(w) for w in set().union(*rows) - codes.keys()})
        for row in rows:
            found = [codes[w] for w in row]
            ids = b"".join([c[0] for c in found])
            yield len(ids) // 4, ids, b"".join([c[1] for c in found])[:-1]


_ENCODERS: dict[str, WordEncoder] = {}


def encode_and_decode(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with n_tokens, token_ids (binary, little-endian 32-bit) and decoded.

    ``tokenizer_file`` is a word-level BPE tokenizer in JSON, read once by the caller's
    process. Texts are taken whole; null and empty texts have no tokens and decode to
    an empty text. Special tokens' strings in a text become those tokens. Repeated rows
    return as often as they come; columns already there under the new names are replaced.
    """
    added = ("n_tokens", "token_ids", "decoded")
    docs = docs.drop(*added)
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = schema_with(docs, n_tokens="long", token_ids="binary", decoded="string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(tokenizer_file)
        if encoder is None:
            encoder = _ENCODERS[tokenizer_file] = WordEncoder(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows = list(encoder.encode_texts([x or "" for x in batch[text].to_pylist()]))
                n, ids, decoded = zip(*rows)
                yield pa.record_batch(
                    [*batch.columns, pa.array(n, pa.int64()), pa.array(ids, pa.binary()), pa.array([d.decode() for d in decoded], pa.string())],
                    names=[*batch.schema.names, *added],
                )

    return docs.mapInArrow(run, schema)
