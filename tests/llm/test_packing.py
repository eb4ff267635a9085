import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stocksync.llm.packing import pack_documents
from stocksync.llm.tokenizing import WordCachedTokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES = os.path.join(FOLDER, "byte_bpe_50k.json")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")

# Made up to cover odd white space, marks, contractions and special-token look-alikes.
ODD_TEXTS = [
    "", " ", "\n", "a", " a", "a ", "a\n", "\na b", "a  b", "a   b c", "a \n b", "x\n\n\ny z", "tab\there and\t there",
    "it's 's 'll don't\n's", "| a | b || c", "a|b", "<|endoftext|> in <|startoftext|>text", "É́ é ΑΣ ΣΑΣ İx", "nb sp   em",
    "line one.\nLine two, three!!\nüber 12,345 €", "\x1c a\x1cb \x1f", "漢字 かな 한국어", "word " * 300, "end with mark |", "a\r\nb \r\n c",
]


@pytest.mark.parametrize("path,drops", [(BYTES, False), (WORDS, True)])
@pytest.mark.parametrize("entries", [500_000, 7])
def test_ids_equal_those_of_whole_texts(path, drops, entries):
    plain = Tokenizer.from_file(path)
    cached = WordCachedTokenizer(path, drops, entries)
    rng = random.Random(6)
    parts = ["Price:", "a", "b.", "<|endoftext|>", " ", " ", " ", " ", "\n", "\t", "\u00a0", "\u2003", "\u3000", "\x85", "\x1f", "\r"]
    mixed = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3_000)]
    for text in ODD_TEXTS * 2 + ["Price: \u00a0 \u00a0 5", "see <|endoftext|> here"] + mixed:
        want = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(cached.encode(text), "<u4").tolist() == want, repr(text)


@pytest.mark.parametrize("path,drops", [(BYTES, False), (WORDS, True)])
def test_plain_words_go_straight_to_the_model(path, drops):
    plain, cached = Tokenizer.from_file(path), WordCachedTokenizer(path, drops)
    rng, letters = random.Random(8), [c for c in map(chr, range(0x260)) if c.isalpha()]
    words = [f"{a}{c}{b}{end}" for c in letters for a in ("", "a", "É") for b in ("", "B", "ñ") for end in ("", ".", "?!...")]
    words += ["".join(rng.choices(letters, k=rng.randint(2, 12))) for _ in range(3_000)]
    text = " ".join(words)
    assert np.frombuffer(cached.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert all(cached._word(word) for word in ("several", "übliche", "año."))
    assert cached._word("it's") is None and cached._word("слово") is None


def test_packing_places_every_token_once(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(ODD_TEXTS)] + [(100 + i, "some words here " * (7 * i), None, 0) for i in range(60)]
    rows += [(900, None, "null text", 1), (901, "twice", "", 0), (901, "twice", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, length long").repartition(3)
    pieces = pack_documents(docs, BYTES, window=64, open_windows=4).collect()

    plain = Tokenizer.from_file(BYTES)
    ids = {r[0]: plain.encode(r[1] or "", add_special_tokens=False).ids + [0] for r in rows}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert zlib.crc32(part.tobytes()) == p.ids_crc32 and p.doc_tokens == len(ids[p.doc_id])
    assert by_doc.keys() == ids.keys()
    for doc_id, own in by_doc.items():
        covered = sorted(i for p in own for i in range(p.start, p.start + p.length))
        assert covered == sorted(list(range(len(ids[doc_id]))) * (2 if doc_id == 901 else 1))
    padding = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        n = sum(p.length for p in own)
        assert n <= 64
        padding += 0 if n & (n - 1) == 0 else 64 - n
    assert padding == 0
    assert len(by_sequence) <= sum(map(len, ids.values())) / 64 + 3 * 7 + 1


def test_packing_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, BYTES).count() == 0
