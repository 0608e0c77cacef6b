import hashlib
import os
from collections import defaultdict

import numpy as np
import zstandard
from tokenizers import Tokenizer

from dbvitals.llm import token_files, warc

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 3000)
    big, limit = "é" * 700, "x" * 1000
    html = [big, None, "", limit, limit, limit[1:], limit[1:], big, "a\r\n\r\nWARC/1.1\r\n" * 90, big] + [f"p{i}" * 400 for i in range(40)]
    rows = [(i, None if i == 3 else f"http://h/{i}\n x", t, "clash") for i, t in enumerate(html)] + [(9, "u", big, ""), (None, "u", "n", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    index = warc.write_archives(df, str(tmp_path / "made"))
    got = warc.read_archives(index).collect()
    assert len(got) == len(rows)
    for r in got:
        text = (html[r["page_id"]] or "" if r["page_id"] is not None else "n").encode()
        same = [i for i, t in enumerate(html) if (t or "").encode() == text]
        original = max(same) if len(text) >= 1000 and r["page_id"] is not None else r["page_id"]
        revisit = original != r["page_id"]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(text), hashlib.sha1(text).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", original) if revisit else ("response", None))
        assert r["html"] == (None if revisit else text)
    for r in index.limit(20).collect():
        headers, _ = warc.read_record(*r[1:])
        assert headers["WARC-Record-ID"] == f"<urn:page:{r['page_id']}>"
    with open(index.first()["uri"], "rb") as f:
        assert zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read(8) == b"WARC/1.1"
    assert warc.read_archives(warc.write_archives(df.limit(0), str(tmp_path / "none"))).count() == 0


def test_token_files_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    texts = [None, "", "one two", "é 😀", "long " * 3000, *(f"number {i} of many" * (i % 9) for i in range(200)), "one two"]
    rows = [(7 * i % 1009, t, 1) for i, t in enumerate(texts)] + [(None, "x", 1), (7, "again", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    index = token_files.write_token_files(df, PATH, str(tmp_path / "ids"))
    encode = Tokenizer.from_file(PATH).encode
    expected = defaultdict(list)
    for doc, text, _ in rows:
        expected[doc].append([*encode(text or "", add_special_tokens=False).ids, 2])
    got = sorted(token_files.read_token_files(index).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d))
    at = 0
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == at and ids in expected[r["doc_id"]]
        at += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(df.limit(0), PATH, str(tmp_path / "no"))).count() == 0
