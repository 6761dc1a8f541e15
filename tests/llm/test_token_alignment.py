"""Token alignment against a plain version on whole texts.  The texts are made up for the tests."""

from __future__ import annotations

import base64
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from pyspark import cloudpickle
from tokenizers import Tokenizer

from skein.llm.token_alignment import align, align_tokens, packed, token_pair, unpacked

FOLDER = os.environ.get("TOKENIZER_DIR")
SCHEMA = "doc_id long, text string, slice string, word int"
ODD = [
    None, "", " ", "   ", "\n", " a", "a ", "a  b", "a   b \n c  d", "　x 　y", "it's <|endoftext|> </s> <unk>", "▁ mark",
    "a▁b", "naïve Straße 東京 🎮🎮", "é‍ ﬁ \x00\x1f x \x85 y", "x" * 30_000, "ab" * 9 + " " * 5_000 + "c", "1 2  3", "a b c", "a b c",
]


def files() -> list[bytes]:
    names = ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")
    return [open(os.path.join(FOLDER, name), "rb").read() for name in names]


def test_overlaps_equal_those_of_all_pairs():
    rng = random.Random(4)
    for _ in range(200):
        size = rng.randint(1, 60)
        a, b = (sorted({*rng.sample(range(1, size + 1), rng.randint(0, size)), size}) for _ in range(2))
        from_start = (np.zeros(len(b), int), np.zeros(len(a), int))
        a_last, b_last, *linked = (part.tolist() for part in align(np.array(a), np.array(b), *from_start))
        assert list(zip(a_last, b_last)) == [(a.index(e), b.index(e)) for e in sorted({*a} & {*b})]
        starts = [[0, *a], [0, *b]]
        assert sorted(zip(*linked)) == [
            (i, j) for i in range(len(a)) for j in range(len(b)) if max(starts[0][i], starts[1][j]) < min(a[i], b[j])
        ]


def test_packed_numbers_come_back():
    numbers = np.array([0, 1, 255, 256, 70_000, 2**31 - 1])
    assert unpacked(packed(numbers)).tolist() == numbers.tolist()
    assert unpacked(packed(numbers[:0])).tolist() == []


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabulary files")
def test_documents_equal_a_plain_alignment(spark):
    rng = random.Random(9)
    words = ["the", "Spark", "don't", "Häuser", "x1", "12345", "--", "word.", "new\nline", "zzqj", "東京"]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(30)]
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    token = {int(rank): base64.b64decode(t) for t, rank in map(bytes.split, files()[0].splitlines())}

    def piece(i: int) -> bytes:
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    described = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = f" {text}".encode()
        if not text or b"".join(map(piece, b)) != whole or b"".join(token[t] for t in a) != whole:
            described.append(([], [], [], []))
            continue
        a_ends, b_ends = list(accumulate(len(token[t]) for t in a)), list(accumulate(len(piece(t)) for t in b))
        links, i, j = [], 0, 0
        while i < len(a) and j < len(b):
            links.append((a[i], b[j]))
            end_a, end_b = a_ends[i], b_ends[j]
            i, j = i + (end_a <= end_b), j + (end_b <= end_a)
        cuts, groups, i, j = sorted({*a_ends} & {*b_ends}), [], 0, 0
        for cut in cuts:
            to_i, to_j = a_ends.index(cut) + 1, b_ends.index(cut) + 1
            groups.append(",".join(map(str, a[i:to_i])) + "|" + ",".join(map(str, b[j:to_j])))
            i, j = to_i, to_j
        described.append((a, b, links, groups))
    counts = Counter(pair for d in described for pair in d[2])
    best: dict[int, int] = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    expected = [
        (i, len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), ";".join(groups))
        for i, (a, b, links, groups) in enumerate(described)
    ]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    assert sorted(map(tuple, align_tokens(docs, *files()).collect())) == expected
    assert align_tokens(docs.where("false"), *files()).count() == 0


def test_tokenizers_are_sent_to_tasks_by_name():
    assert cloudpickle.loads(cloudpickle.dumps(token_pair)) is token_pair
