"""Token ids, token files and packing against the tokenizers library itself. All texts are made up for the tests."""

import os
import random
import subprocess
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from panecraft.llm.packing import pack_documents
from panecraft.llm.token_files import TokenFile, TokenFileWriter, read_token_files, write_token_files
from panecraft.llm.tokens import encoder

ODD = ["hello <|endoftext|> b", "<|ENDOFTEXT|>x<|endoftext|>", "a<unk></s> b <s>", "", " ", "a", "x  y\n\nz ", "It's 12.5 kg  now", "STRASSE İSTANBUL ΟΔΟΣ", "é é", "<|endoftext|> a", "a\x00b", "中文 🎉\t!"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_same_ids_as_the_whole_text(name):
    r = random.Random(4)
    texts = ODD + ["".join(r.choices("aB é'sΣß\n \t ́!1中", k=30)) for _ in range(2000)]
    plain = Tokenizer.from_file(vocabulary(name))
    for text, ids in zip(texts, encoder(vocabulary(name)).encode(texts)):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, ascii(text)


def test_encoding_starts_no_threads():
    """A worker has one core; each thread more would keep memory of its own."""
    code = """if True:
        import os, sys
        from panecraft.llm.tokens import encoder
        encode = encoder(sys.argv[1])
        before = len(os.listdir("/proc/self/task"))
        encode.encode([f"中{k} word{k}" for k in range(5000)])
        print(len(os.listdir("/proc/self/task")) - before)"""
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"} | {"PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", code, vocabulary("byte_bpe_50k.json")], env=env, capture_output=True, text=True, check=True)
    assert done.stdout.split() == ["0"]


def test_token_file_reads_single_documents(tmp_path, monkeypatch):
    monkeypatch.setattr("panecraft.llm.token_files.FRAME_IDS", 10)
    docs = [(3, np.arange(25, dtype=np.uint32)), (None, np.zeros(0, np.uint32)), (7, np.full(10, 70000, np.uint32))]
    with open(tmp_path / "a.zst", "wb") as f:
        writer = TokenFileWriter(f)
        for doc in docs:
            writer.add(*doc)
        writer.close()
    file = TokenFile(str(tmp_path / "a.zst"))
    assert file.ids == [3, None, 7]
    assert file.document(0).tolist() == docs[0][1].tolist() and file.document(2).tolist() == docs[2][1].tolist()
    assert [(i, x.tolist()) for i, x in file.documents()] == [(i, x.tolist()) for i, x in docs]
    damaged = bytearray((tmp_path / "a.zst").read_bytes())
    damaged[file.offsets[1] - 1] ^= 1
    (tmp_path / "b.zst").write_bytes(damaged)
    with pytest.raises(Exception):
        TokenFile(str(tmp_path / "b.zst")).document(0)


def test_token_files_round_trip(documents, tmp_path):
    rows = [(5, "b c"), (None, "n"), (1, None), (2, ""), (9, "long " * 5000), (5, "b c")]
    path = vocabulary("word_bpe_49k.json")
    files = write_token_files(documents(rows), str(tmp_path / "out"), path, end_id=2)
    got = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 1, 2, 5, 5, 9]
    texts, start = dict(rows), 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == start and ids == Tokenizer.from_file(path).encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        start += len(ids)
    assert read_token_files(write_token_files(documents([]), str(tmp_path / "none"), path, end_id=2)).count() == 0


def test_packing_places_every_id_once(documents):
    r = random.Random(2)
    rows = [(k, " ".join(r.choices(["alpha", "beta", "gamma", "delta", "river", "stone"], k=r.randint(0, 90)))) for k in range(80)]
    rows += [(None, "no id"), (500, None)]
    path = vocabulary("byte_bpe_50k.json")
    pieces = pack_documents(documents(rows).coalesce(1), path, window=64).collect()
    by_place = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    for a, b in zip(by_place, by_place[1:]):
        assert b.offset == (a.offset + a.length if a.sequence_id == b.sequence_id else 0)
        assert a.sequence_id == b.sequence_id or a.offset + a.length == 64
    for doc_id, text in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [0]
    assert pack_documents(documents([]), path).count() == 0
