"""Token alignment against a plain version that aligns whole texts."""

import hashlib
import os
import random
from collections import Counter

import pytest

from routewise.llm import alignment

sentencepiece = pytest.importorskip("sentencepiece")
tokenizers = pytest.importorskip("tokenizers")

# Texts made up for this test, with odd spaces, control strings and copies.
TEXTS = [None, "", " ", "  ", "a", " a", "a ", "two  spaces", "two   spaces and one", "line\n next", "line \nnext\n\n  x",
         "tab\t tab", "<|endoftext|> </s> <0x41>", "a ▁ mark", "日本語 のテキスト 👩‍👧", "\x00 zero \x1c x", "=" * 3000,
         "don't stop 's 1234567", "  hard space  x", "copy of this", "copy of this", "copy of this",
         "straße Ñandú 'll café", " " * 300_000 + "x", "a" * 50_000]


def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts):
    first = tokenizers.Tokenizer.from_file(paths()[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=paths()[1])
    characters = alignment._byte_characters()
    rows, counts = [], Counter()
    for text in texts:
        links, groups = [], []
        if text:
            a = [(i, bytes(characters[c] for c in first.id_to_token(i)))
                 for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, alignment._piece_bytes(second, i)) for i in second.encode(text)]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                i = j = 0
                while i < len(a):
                    left, right = [a[i]], [b[j]]
                    while (n := sum(len(t) for _, t in left)) != (m := sum(len(t) for _, t in right)):
                        if n < m:
                            i += 1
                            left.append(a[i])
                        else:
                            j += 1
                            right.append(b[j])
                    i, j = i + 1, j + 1
                    groups.append(([x for x, _ in left], [y for y, _ in right]))
                links = [(x, y) for left, right in groups for x in left for y in right]
        counts.update(set(links))
        rows.append((groups, links))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    out = []
    for groups, links in rows:
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
                    sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
                    hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return out


@pytest.mark.parametrize("head_pairs", [alignment.HEAD_PAIRS, 20, 0])
def test_equals_plain_alignment_of_whole_texts(spark, head_pairs):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz    \n.,AEé'0123"
    texts = TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 300))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_tokenizers(docs, *paths(), head_pairs=head_pairs).collect()}
    for i, want in enumerate(plain_alignment(texts)):
        assert got[i] == want, (i, texts[i])


def test_empty_table_and_rows_without_ids(spark):
    schema = "doc_id long, text string"
    assert alignment.align_tokenizers(spark.createDataFrame([], schema), *paths()).count() == 0
    docs = spark.createDataFrame([(None, "same id"), (None, "same id"), (5, None), (5, "other")], schema)
    rows = alignment.align_tokenizers(docs, *paths()).collect()
    assert sorted((r["doc_id"] or 0, r["n_a"]) for r in rows) == [(0, 2), (0, 2), (5, 0), (5, 1)]
