"""Token ids of whole texts, with repeated words encoded once.

Encoding costs microseconds per word, and most words of a corpus repeat.
``WordCachedTokenizer`` cuts a text at places where the tokenizer cuts it
anyway (a single blank or line break between two other characters), encodes
each distinct stretch once per worker and joins the ids.  A word of Latin letters
goes straight to the tokenizer's model, as the steps before that would pass it on
in one piece.  The ids equal those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np
from tokenizers import Tokenizer

# Distinct stretches kept per worker process (about 250 bytes each).
CACHE_ENTRIES = 1_500_000
ENCODE_BATCH = 2_000
# Punctuation that may follow a word, and the end of the Latin letters.
_ENDS = ".,;:!?"
_LATIN_END = "\u0250"
_SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")
_LOADED: dict[tuple[str, bool], WordCachedTokenizer] = {}
# Stands for a stretch whose ids depend on the white space around it.
_UNSETTLED = False


class WordCachedTokenizer:
    """A tokenizer file whose results are kept by stretch of text.

    ``drops_white_space`` tells which kind it is: a vocabulary that ignores
    white space, or a byte-level one where a word's leading blank belongs to
    its first token.  A text that holds a special token's string is encoded as a whole.
    """

    def __init__(self, path: str, drops_white_space: bool, entries: int = CACHE_ENTRIES):
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._drops = drops_white_space
        self._entries = entries
        self._known: dict[str, bytes] = {}
        self._mark = "|" if drops_white_space else "\n"
        self._mark_id = self._ids(self._mark)[0]
        self._model = self._tokenizer.model
        self._letters, self._lead = self._letter_forms()
        self._end_ids = {"": b""}

    def _pieces(self, text: str) -> list[str]:
        """What the model gets for ``text``."""
        normal, cut = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        text = normal.normalize_str(text) if normal else text
        return [piece for piece, _ in cut.pre_tokenize_str(text)] if cut else []

    def _letter_forms(self) -> tuple[dict[int, str], str]:
        """How the model gets each Latin letter, and what it gets before a word; no letters if it may get words in parts.

        Letters that change or cut a word around them are given as NUL.
        """
        first = self._pieces(" a")
        ends_cut = all(self._pieces("a" + end)[:1] == ["a"] and len(self._pieces("a" + end)) == 2 for end in _ENDS)
        if self._pieces("a") != ["a"] or len(first) != 1 or not ends_cut or len(self._pieces("abCDeFGhiJ" * 4)) != 1:
            return {}, ""
        forms = {}
        for letter in filter(str.isalpha, map(chr, range(ord(_LATIN_END)))):
            form = self._pieces(f"a{letter}a")
            forms[ord(letter)] = form[0][1:-1] if len(form) == 1 else "\0"
        return forms, first[0][:-1]

    def _word(self, stretch: str) -> bytes | None:
        """Ids of a word of Latin letters and the punctuation after it; None for anything else."""
        word = stretch.rstrip(_ENDS)
        if not (self._letters and word.isalpha() and (word.isascii() or max(word) < _LATIN_END)):
            return None
        piece = word.translate(self._letters)
        if "\0" in piece:
            return None
        ids = [token.id for token in self._model.tokenize(self._lead + piece)]
        end = stretch[len(word) :]
        if end not in self._end_ids:
            self._end_ids[end] = np.array(self._ids(end), "<u4").tobytes()
        return struct.pack(f"<{len(ids)}I", *ids) + self._end_ids[end]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if any(token in text for token in self._special):
            return np.array(self._ids(text), "<u4").tobytes()
        if self._drops:
            return self._joined(text.replace("\n", " ").split(" "))
        if not ("\n\n" in text or "  " in text or " \n" in text or "\n " in text or text[0].isspace()):
            # A line break becomes the start of the next stretch; the one put in
            # front of the text is taken off again.
            try:
                return self._joined(("\n" + text).replace("\n", " \n").split(" ")[1:])[4:]
            except TypeError:  # an unsettled stretch: blanks next to other white space
                pass
        first, *rest = _SINGLE_BLANK.split(text)
        last = rest.pop() if rest and rest[-1][-1].isspace() else ""
        ends = [np.array(self._ids(part), "<u4").tobytes() for part in (first, last and " " + last)]
        return ends[0] + self._joined(rest) + ends[1]

    def _joined(self, stretches: list[str]) -> bytes:
        known = self._known
        ids = list(map(known.get, stretches))
        if None in ids:
            new = {s for s, found in zip(stretches, ids, strict=True) if found is None}
            if len(known) + len(new) > self._entries:
                known.clear()
                new = set(stretches)
            new = list(new)
            for at in range(0, len(new), ENCODE_BATCH):
                self._learn(new[at : at + ENCODE_BATCH])
            ids = [known[s] for s in stretches]
        return b"".join(ids)

    def _learn(self, stretches: list[str]) -> None:
        """Encode new stretches: words one by one, others in one call, set apart by a mark with an id of its own."""
        together, own = [], self._known
        for s in stretches:
            if (ids := self._word(s)) is not None:
                own[s] = ids
                continue
            body = s[1:] if s[:1] == "\n" and not self._drops else s
            if not self._drops and body != body.strip():
                own[s] = _UNSETTLED
            elif not body or self._mark in body or body != body.strip() or not body.isprintable():
                own[s] = np.array(self._ids(s if self._drops or s[:1] == "\n" else " " + s), "<u4").tobytes()
            else:
                together.append(s)
        if not together:
            return
        if self._drops:
            text = " | ".join(together)
        else:
            text = "\n".join(s[1:] if s[0] == "\n" else " " + s for s in together)
        ids = np.array(self._ids(text), "<u4")
        ends = [*np.flatnonzero(ids == self._mark_id).tolist(), len(ids)]
        raw, start = ids.tobytes(), 0
        lead = np.array([self._mark_id], "<u4").tobytes()
        for s, end in zip(together, ends, strict=True):
            own[s] = (lead if s[0] == "\n" else b"") + raw[4 * start : 4 * end]
            start = end + 1


def cached_tokenizer(path: str, drops_white_space: bool, entries: int = CACHE_ENTRIES) -> WordCachedTokenizer:
    """This process's tokenizer for a file, loaded once; the first call sets how much it keeps."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = (path, drops_white_space)
    if key not in _LOADED:
        _LOADED[key] = WordCachedTokenizer(path, drops_white_space, entries)
    return _LOADED[key]
