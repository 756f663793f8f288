"""Token alignment against a plain version. All texts are made up for these tests."""

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from linkrank.llm import token_alignment
from linkrank.llm.batches import read_texts

ODD = [None, "", " ", "  two  spaces\n\n  and lines \n", "one", "<|endoftext|> is text", "low ▁ line", "<0x41> <s>"]
ODD += ["aaaa" * 900, "é漢字😀 " * 90, "tab\t\tx \t y", "é a b \x00\x1c c", " lead", "trail ", "\r\n{\r", "it's I'LL don't", "one"]


def plain_alignment(texts, folder):
    """All figures worked out token by token from the tokenizers' own libraries."""
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(c): c for c in shown} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in shown)}

    def spans(ids, coded):
        at, found = 0, []
        for i, token in zip(ids, coded):
            found.append((i, at, at + len(token)))
            at += len(token)
        return found

    rows = []
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        coded_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        coded_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b.id_to_piece(i)) for i in ids_b)]
        if not text or not b"".join(coded_a) == b"".join(coded_b) == f" {text}".encode():
            rows.append(None)
            continue
        spans_a, spans_b = spans(ids_a, coded_a), spans(ids_b, coded_b)
        links, j = [], 0
        for i, start, end in spans_a:
            while spans_b[j][2] <= start:
                j += 1
            k = j
            while k < len(spans_b) and spans_b[k][1] < end:
                links.append((i, spans_b[k][0]))
                k += 1
        cuts = sorted({e for *_, e in spans_a} & {e for *_, e in spans_b})
        groups, start = [], 0
        by_cut = [defaultdict(list), defaultdict(list)]
        for side, held in zip(by_cut, (spans_a, spans_b)):
            at = 0
            for i, _, end in held:
                while cuts[at] < end:
                    at += 1
                side[at].append(str(i))
        groups = ";".join(f"{','.join(by_cut[0][g])}|{','.join(by_cut[1][g])}" for g in range(len(cuts)))
        rows.append((len(ids_a), len(ids_b), len(cuts), links, groups))
    times = Counter(link for row in rows if row for link in row[3])
    best = defaultdict(int)
    for (_, j), n in times.items():
        best[j] = max(best[j], n)
    expected = []
    for n_a, n_b, n_groups, links, groups in (row or (0, 0, 0, [], "") for row in rows):
        n_best, total = sum(times[link] == best[link[1]] for link in links), sum(times[link] for link in links)
        expected.append((n_a, n_b, n_groups, len(links), n_best, total, groups))
    return expected


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken")) as ranks, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return ranks.read(), model.read()


@pytest.mark.parametrize("keys", [(token_alignment.PART_KEYS, token_alignment.TABLE_KEYS), (500, 1500)])
def test_alignment_equals_the_plain_one(spark, docs_of, sf0001, vocabularies, monkeypatch, keys):
    """With all pairs in one table, and with so many that several passes are needed."""
    monkeypatch.setattr(token_alignment, "PART_KEYS", keys[0])
    monkeypatch.setattr(token_alignment, "TABLE_KEYS", keys[1])
    texts = ODD + [row.text for row in read_texts(spark, sf0001).collect()]
    found = token_alignment.align_tokens(docs_of(texts).repartition(7), *vocabularies).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in found] == plain_alignment(texts, os.environ["TOKENIZER_DIR"])


def test_alignment_of_nothing(docs_of, vocabularies):
    assert token_alignment.align_tokens(docs_of(["x"]).limit(0), *vocabularies).count() == 0
    assert token_alignment.align_tokens(docs_of([None, ""]), *vocabularies).where("n_links = 0").count() == 2
