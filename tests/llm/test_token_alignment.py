"""Aligned tokens against a plain loop over byte offsets."""

import hashlib
import json
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from lander.llm import token_alignment as T

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up texts: special tokens' names, the space mark, odd blanks, other scripts, repeats.
TEXTS = [
    None, "", " ", "Hello world", "Hello world", "Hello world", "hello  worlds <s></s><unk> <|endoftext|> end", "a▁b", "\t\n x ",
    "Être déjà là", "한국어 텍스트 日本語", "é\u0000�", "internationalisation " * 40, " x y", "🙂🙃", "ﬁne ½",
]


def spans(tokens):
    out, at = [], 0
    for i, b in tokens:
        out.append((i, at, at + len(b)))
        at += len(b)
    return out


def expected(rows):
    bpe = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    bpe.encode_special_tokens = True
    sp = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    names = {i: t for t, i in json.load(open(f"{FOLDER}/byte_bpe_50k.json"))["model"]["vocab"].items()}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    piece = lambda p: bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode()
    seen, counts = {}, Counter()
    for doc, text in rows:
        a = [(i, bytes(letters[c] for c in names[i])) for i in bpe.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, piece(sp.id_to_piece(i))) for i in sp.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(t for _, t in x) != whole for x in (a, b)):
            seen[doc] = None
            continue
        a, b = spans(a), spans(b)
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        group = lambda x, lo, hi: ",".join(str(i) for i, s, e in x if lo <= s and e <= hi)
        text = ";".join(f"{group(a, lo, hi)}|{group(b, lo, hi)}" for lo, hi in zip([0, *ends], ends))
        seen[doc] = len(a), len(b), len(ends), links, hashlib.sha256(text.encode()).hexdigest()
        counts.update(links)
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    out = {}
    for doc, x in seen.items():
        if x is None:
            out[doc] = (0, 0, 0, 0, 0, 0, "")
        else:
            *sizes, links, digest = x
            out[doc] = (*sizes, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), digest)
    return out, counts


@pytest.mark.parametrize("block", [T.BLOCK_LINKS, 30])
def test_matches_plain_loop(spark, monkeypatch, block):
    monkeypatch.setattr(T, "BLOCK_LINKS", block)
    monkeypatch.setattr(T, "AT_ONCE", 250)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, key string")
    definition, pieces = open(f"{FOLDER}/byte_bpe_50k.json").read(), open(f"{FOLDER}/piece_bpe_32k.model", "rb").read()
    found, pairs = T.aligned_texts(docs, definition, pieces)
    want, counts = expected(list(enumerate(TEXTS)))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == want
    assert {(r.a_id, r.b_id): r.n for r in pairs.collect()} == counts
    assert sum(x[0] > 0 for x in want.values()) >= 9


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert T.aligned_texts(docs, open(f"{FOLDER}/byte_bpe_50k.json").read(), open(f"{FOLDER}/piece_bpe_32k.model", "rb").read())[0].count() == 0
