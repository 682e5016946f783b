import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import frame, odd_texts, prose
from vitalflow.llm import idcoder
from vitalflow.llm.token_files import document_starts, read_file, read_token_files, records, write_token_files


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("size", [0, 1, 33, idcoder.BLOCK, 3 * idcoder.BLOCK + 100])
def test_coder_gives_ids_back(size):
    rng = np.random.default_rng(size)
    for ids in (np.full(size, 50256), rng.integers(0, 50257, size), rng.zipf(1.3, size) % 50257, np.arange(size) % 7):
        blocks = idcoder.encode(ids.astype(np.uint32), 50257)
        assert (idcoder.decode(blocks, size, 50257) == ids).all()


def test_repeated_ids_take_little_room():
    ids = np.tile(np.random.default_rng(1).integers(0, 50257, 50), 400)
    assert sum(map(len, idcoder.encode(ids, 50257))) * 32 < len(ids) * 2


def test_coding_takes_little_memory():
    ids = (np.random.default_rng(1).zipf(1.3, 256 * idcoder.BLOCK) % 50257).astype(np.uint32)
    tracemalloc.start()
    try:
        idcoder.encode(ids, 50257)
        assert tracemalloc.get_traced_memory()[1] < 6 * ids.nbytes
    finally:
        tracemalloc.stop()


def test_any_block_can_be_read_alone():
    ids = np.random.default_rng(2).zipf(1.2, 5 * idcoder.BLOCK) % 1000
    blocks = idcoder.encode(ids, 1000)
    assert (idcoder.decode(blocks[3:4], idcoder.BLOCK, 1000) == ids[3 * idcoder.BLOCK : 4 * idcoder.BLOCK]).all()


def test_files_round_trip(spark, tmp_path, vocabulary):
    rng = random.Random(5)
    texts = [*odd_texts(rng), *[prose(rng, rng.randint(0, 300)) for _ in range(300)], "same", "same", "other"]
    rows = [(900 - 3 * i, t, "web") for i, t in enumerate(texts[:-3])] + [(-5, t, "web") for t in texts[-3:]] + [(None, "no id", None)]
    path = str(tmp_path / "ids")
    write_token_files(frame(spark, rows).repartition(7), path, vocabulary, file_bytes=100_000)
    got = document_starts(read_token_files(spark, path)).orderBy("start").collect()
    assert len({r.file for r in got}) > 2
    tokenizer = Tokenizer.from_file(vocabulary)
    whole = {r[:2]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2] for r in rows}
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.ids) for r in got) == sorted((i is not None, i or 0, whole[i, t]) for i, t, _ in rows)
    assert [r.doc_id for r in got] == [None, *sorted(r[0] for r in rows if r[0] is not None)]
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got[:-1])]).tolist()
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) and r.n_tokens == len(r.ids) for r in got)


def test_damage_is_found():
    from vitalflow.llm.token_files import DOCUMENT

    docs = np.zeros(1, DOCUMENT)
    content = b"".join(r + b"\n" for r in records(0, np.arange(9000, dtype=np.uint32), 50257, docs))
    assert len(read_file(content)[1]) == 9000
    with pytest.raises(ValueError):
        read_file(content[:2000] + bytes([content[2000] ^ 1]) + content[2001:])


def test_empty_table(spark, tmp_path, vocabulary):
    path = str(tmp_path / "none")
    write_token_files(frame(spark, []), path, vocabulary)
    assert document_starts(read_token_files(spark, path)).count() == 0
