"""Document operators against plain versions of themselves. All texts are made up for these tests."""

import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from linkrank.llm import contamination, fingerprints, language, near_duplicates, packing, quality, repeated_text
from linkrank.llm.tables import sample_of_texts
from linkrank.llm.components import connected_components
from linkrank.llm.token_counts import count_tokens, tokenizer_definition

ODD = [None, "", " \n\t ", "one", "ΑΣ Σ. İI'll <|endoftext|>x !!!??", "aaaa" * 900, "a b c d e f " * 400, "é漢字😀 " * 90]


def words(rng, count):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    passage = words(rng, 60)
    made = [words(rng, rng.randint(1, 300)) for _ in range(60)]
    copies = [re.sub(r"\b[a-c]\w*", lambda m: m[0] if rng.random() < 0.9 else "zz", text) for text in made[:20]]
    return [*ODD, *made, *copies, *made[:5], *(f"{words(rng, 20)} {passage} {words(rng, 9)}" for _ in range(9)), *ODD]


def test_token_counts_equal_the_tokenizer(docs_of, texts):
    definition = tokenizer_definition("word_bpe_49k.json")
    exact = Tokenizer.from_str(definition)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs_of(texts), definition).collect()}
    expected = [(len((t or "").encode()), len(exact.encode(t or "", add_special_tokens=False).ids)) for t in texts]
    assert found == dict(enumerate(expected))


def test_packing_is_an_exact_round_trip(docs_of, texts):
    definition = tokenizer_definition("word_bpe_49k.json")
    exact = Tokenizer.from_str(definition)
    rows = packing.pack_documents(docs_of(texts), definition, window=256).collect()
    for doc_id, text in enumerate(texts):
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc_id)
        ids = memoryview(b"".join(ids for _, ids in pieces)).cast("I").tolist()
        assert ids == [*exact.encode(text or "", add_special_tokens=False).ids, 2]
    lengths = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths[r.sequence_id]
        lengths[r.sequence_id] += r.length
    assert all(size <= 256 and size & (size - 1) == 0 for size in lengths.values())


def test_near_duplicates_equal_comparing_all_pairs(docs_of, texts):
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(5, len(own))
        sets.append({tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicate_groups(docs_of(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))
    }


def test_near_duplicates_within_a_template(docs_of):
    """All texts share three quarters of their words, which doesn't link them; some have a closer copy far behind."""
    template = [f"t{i}" for i in range(86)]
    own = [[f"own{i}-{j}" for j in range(14)] for i in range(2000)]
    copies = [[*own[7 * i][:4], *(f"copy{i}-{j}" for j in range(10))] for i in range(200)]
    docs = docs_of([" ".join([*template, *rest]) for rest in [*own, *copies]])
    found = near_duplicates.near_duplicate_groups(docs, words=1).where("NOT kept").collect()
    assert {(r.component_id, r.doc_id) for r in found} == {(7 * i, 2000 + i) for i in range(200)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 160)}


@pytest.mark.parametrize("settled_bytes", [repeated_text.SETTLED_BYTES, 3000])
def test_repeated_text_equals_counting_every_string(docs_of, texts, monkeypatch, settled_bytes):
    monkeypatch.setattr(repeated_text, "SETTLED_BYTES", settled_bytes)
    coded = [(text or "").encode() for text in texts]
    times = Counter(text[i : i + 200] for text in coded for i in range(len(text) - 199))
    for row in repeated_text.find_repeated(docs_of(texts)).collect():
        text, marked = coded[row.doc_id], set()
        for i in range(len(text) - 199):
            if times[text[i : i + 200]] > 1:
                marked.update(range(i, i + 200))
        assert {i for a, b in row.spans for i in range(a, b)} == marked
    cut = repeated_text.cut_repeated(docs_of(texts))
    assert cut.columns == docs_of(texts).columns and cut.count() == len(texts)


def test_benchmark_passages_are_found_across_blocks(spark, docs_of, monkeypatch):
    rng = random.Random(5)
    items = [words(rng, 14), words(rng, 12), "Short One", "...", None]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    texts = [items[0].upper().replace(" ", " - "), f"x {items[1]} short, ONE y", "short two", None, ""]
    for block in (contamination.BLOCK_BYTES, 1):
        monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
        rows = contamination.find_passages(docs_of(texts), benchmark).orderBy("doc_id").collect()
        assert [r["items"] for r in rows] == [["0"], ["1", "2"], [], [], []]
        assert [r.hit_spans for r in rows] == [[[0, 13]], [[1, 14]], [], [], []]
    assert contamination.find_passages(docs_of(texts), benchmark.limit(0)).where("n_words > 0").count() == 3


def test_fingerprints(spark):
    rng = random.Random(8)
    text, other = words(rng, 3000), words(rng, 3000)
    rows = [(0, text, text, other), (1, text, f"{text} {other}", None), (2, None, "", " ")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, edited string, next_text string")
    same, half, empty = fingerprints.compare_versions(frame).orderBy("doc_id").collect()
    assert same.fingerprint == same.edited_fingerprint and same.near_edited == 1 and same.near_next < 0.01
    assert abs(half.near_edited - 0.5) < 0.05 and (empty.n_chars, empty.fingerprint, empty.near_edited) == (0, "", 1)


def test_short_texts_have_fingerprints_of_their_own(spark):
    short = [" ".join(f"w{i}x{j}" for j in range(1 + i % 12)) for i in range(60)]
    rows = [(i, text, f"{text} more", short[i - 1]) for i, text in enumerate(short)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, edited string, next_text string")
    found = fingerprints.compare_versions(frame).collect()
    assert len({r.fingerprint for r in found} - {""}) == len(short)
    assert all(r.near_edited < 1 and r.near_next == 0 for r in found)


def test_classifiers_learn_and_take_odd_texts(docs_of):
    rng = random.Random(2)
    good = [words(rng, 60) for _ in range(80)]
    bad = [text.replace(" ", "*** ") for text in good]
    model = quality.fit([(t, 1) for t in good[:60]] + [(t, 0) for t in bad[:60]])
    scores = [r.score for r in quality.score_texts(docs_of([*good[60:], *bad[60:], *ODD]), model).orderBy("doc_id").collect()]
    assert min(scores[:20]) > 0.5 > max(scores[20:40]) and all(0 <= s <= 1 for s in scores)
    assert quality.fit([]).score(0j) == pytest.approx(0.5)
    net = language.fit([(t, "plain") for t in good[:60]] + [(t, "starred") for t in bad[:60]])
    rows = language.identify(docs_of([*good[60:], *bad[60:], *ODD]), net).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:43]] == ["plain"] * 20 + ["starred"] * 20 + ["und"] * 3
    assert {r.lang_pred for r in language.identify(docs_of(ODD), language.fit([])).collect()} == {"und"}


def test_texts_of_no_known_language_are_dropped(spark):
    """Two made-up languages with letters of their own; the last texts are half one and half the other."""
    rng = random.Random(6)
    low = [words(rng, 120)[:512] for _ in range(70)]
    high = [text.translate(str.maketrans("abcdefgh", "qrstuvwx")) for text in low]
    mixed = [one[:256] + other[256:] for one, other in zip(low[:10], high[:10])]
    rows = [(text, "low") for text in low] + [(text, "high") for text in high] + [(text, None) for text in [*mixed, "..."]]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == set(range(140))
    unlabelled = docs.where("lang IS NULL")
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == 11


def test_empty_tables(docs_of):
    empty, definition = docs_of(["x"]).limit(0), tokenizer_definition("word_bpe_49k.json")
    assert count_tokens(empty, definition).count() == packing.pack_documents(empty, definition).count() == 0
    assert near_duplicates.near_duplicate_groups(empty).count() == repeated_text.cut_repeated(empty).count() == 0


def test_samples_hold_rare_labels(spark):
    """Made-up texts: one in 500 has the rare label."""
    docs = spark.createDataFrame([(i, f"text {i}", "rare" if i % 500 == 0 else "common") for i in range(2000)], "doc_id long, text string, lang string")
    labels = [label for _, label in sample_of_texts(docs, docs, "lang", 50, evenly=True)]
    assert (labels.count("rare"), labels.count("common")) == (4, 46)
