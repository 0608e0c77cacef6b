import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from dbvitals.llm.packing import OpenWindows, pack, packed
from dbvitals.llm.tokens import WordEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", "A  b\tc\x0b\r\n", "don't <|endoftext|> x<|endoftext|>y", "é ́    ΟΔΟΣ İ", "字 😀😀", "w " * 9000, "q" * 5000]


def plain_ids(text):
    return [*Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids, 2]


def test_word_by_word_ids_equal_whole_text_ids():
    encoder = WordEncoder(open(PATH).read())
    for text in ODD:
        assert encoder.encode(text).tolist() == plain_ids(text)


def test_piece_goes_where_the_sum_of_squares_is_smallest():
    rng, windows = random.Random(1), OpenWindows(20)
    for _ in range(2000):
        length, before = rng.randrange(1, 21), windows.counts.copy()
        options = []
        for h in range(21 - length):
            after = before.copy()
            if h and not after[h]:
                continue
            after[h] -= h > 0
            if h + length < 20:
                after[h + length] += 1
            options.append((after ** 2).sum())
        windows.place("x", length)
        assert (windows.counts ** 2).sum() == min(options)


def test_pack_keeps_every_id_and_pads_nothing():
    rng = random.Random(2)
    docs = [(i, np.arange(rng.choice([1, 2, 30, 64, 65, 300]))) for i in range(500)]
    seen = defaultdict(list)
    for sequence in pack(iter(docs), 64):
        n = sum(len(x[2]) for x in sequence)
        assert n == 64 or n & (n - 1) == 0
        for doc, start, ids, total in sequence:
            assert ids[0] == start and total == len(docs[doc][1])
            seen[doc] += ids.tolist()
    assert {d: sorted(x) for d, x in seen.items()} == {i: x.tolist() for i, x in docs}


@pytest.mark.parametrize("rows", [0, len(ODD)])
def test_packed_documents(spark, rows):
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(ODD)][:rows], "doc_id long, text string, start int")
    pieces, ends = defaultdict(dict), defaultdict(int)
    for r in sorted(packed(df, PATH).collect(), key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]] and crc32(r["ids"]) == r["ids_crc32"]
        ends[r["sequence_id"]] += r["length"]
        pieces[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
    assert {i: sum((x[s] for s in sorted(x)), []) for i, x in pieces.items()} == {i: plain_ids(t) for i, t in enumerate(ODD[:rows])}
