"""Each text operator against a brute-force version or an exact round trip. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from carbonfold.llm import (
    decontamination,
    fingerprints,
    language,
    personal_data,
    perspectives,
    simhash,
    toxicity,
    url_filter,
    viterbi,
    warc,
)
from carbonfold.llm.components import components
from carbonfold.llm.tagger import Tagger

DOCS = "doc_id long, text string, score string, fingerprint int"


def docs_frame(spark, texts):
    """Documents with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS).repartition(3)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


# SimHash ---------------------------------------------------------------------------


def plain_simhash(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(own[i : i + 3]) for i in range(max(len(own) - 2, 1))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "a b", "A b c  d\x0be É", "x y z " * 50])
def test_simhash_equals_its_definition(text):
    assert simhash.simhash(text) == plain_simhash(text)


def linked(values, bits):
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if bin(values[i] ^ values[j]).count("1") <= bits:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return root


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", "one", "one", *(words(rng, 60) for _ in range(30))]
    texts += [t.replace(t[:4], "zzzz", 1) for t in texts[4:20]] + [texts[5]] * 40
    got = {r.doc_id: r for r in simhash.near_duplicates(docs_frame(spark, texts)).collect()}
    prints = [plain_simhash(t) for t in texts]
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == linked(prints, 3)
    kept = simhash.first_of_each_group(docs_frame(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(linked(prints, 3)) and kept.columns[3] == "fingerprint"


@pytest.mark.parametrize("dense", [False, True])
def test_trie_join_of_random_values(dense):
    rng = np.random.default_rng(3)
    start = rng.integers(0, 2**40, 1 if dense else 60)
    values = np.unique(np.concatenate([start ^ (1 << rng.integers(0, 40)) ^ (1 << rng.integers(0, 40)) for _ in range(60)]))
    values = values[:400].astype(np.uint64)
    root = simhash.trie_links(values, np.zeros(len(values), np.int64), 48, 3)
    assert root.tolist() == linked([int(v) for v in values], 3)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 6])
def test_links_of_fingerprints_that_share_a_block(spark, max_bits):
    rng = random.Random(max_bits)
    values = [(0xABCD << 48) | rng.getrandbits(48) for _ in range(150)]
    for _ in range(150):  # neighbours at up to one bit more than the limit, anywhere in the fingerprint
        value = rng.choice(values)
        for bit in rng.sample(range(64), rng.randint(0, max_bits + 1)):
            value ^= 1 << bit
        values.append(value)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    edges = simhash.links(spark.createDataFrame(signed, "fingerprint long"), max_bits).collect()
    root = {v: v for (v,) in signed}
    for edge in edges:
        assert ((edge.a ^ edge.b) % (1 << 64)).bit_count() > 0
        old, new = root[edge.a], root[edge.b]
        root = {v: new if r == old else r for v, r in root.items()}
    expected = linked(values, max_bits)
    assert len(set(root.values())) == len(set(expected))
    assert len({(root[v], e) for (v,), e in zip(signed, expected)}) == len(set(expected))


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(30)] + [(5, 5)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


# Fingerprints ----------------------------------------------------------------------


def test_sketches_depend_on_the_words_alone():
    rng = random.Random(1)
    a, b = words(rng, 900), words(rng, 900)
    alone, again = fingerprints.sketches([a])[0], fingerprints.sketches(["x y", None, a.replace(" ", "\n  ")])[2]
    assert np.array_equal(alone, again) and len(alone) > 60
    other = fingerprints.sketches([b])[0]
    both = fingerprints.sketches([a + " " + b])[0]
    assert fingerprints.containment(alone, other) == 0 and fingerprints.containment(alone, both) == 1
    union = fingerprints.merged(alone, other)
    assert np.isin(union, both).all() and len(both) - len(union) <= 4
    assert np.array_equal(fingerprints.from_text(fingerprints.to_text(alone)), alone)
    half = fingerprints.sketches([a[: len(a) // 2] + " " + b[len(b) // 2 :]])[0]
    assert 0.3 < fingerprints.containment(alone, half) < 0.7


@pytest.mark.parametrize("scale", [1, 2, 8])
def test_sketches_equal_plain_sets_of_shingles(scale):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abc", k=rng.choice([0, 1, 4, 5, 9, 60, 400]))) for _ in range(60)] + [words(rng, 300)]
    plain = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if (w := t.split()) else set() for t in texts]
    full = fingerprints.sketches(texts, scale=1)
    number = {s: h for own, hashes in zip(plain, full) if len(own) == 1 for s, h in zip(own, hashes)}
    assert [len(s) for s in plain] == [len(s) for s in full] and len(set(number.values())) == len(number)

    def kept(hashes):
        hashes = sorted(set(hashes))
        return [h for h in hashes if h <= (2**64 - 1) // scale] or hashes[:1]

    sketches = fingerprints.sketches(texts, scale=scale)
    assert [s.tolist() for s in sketches] == [kept(s.tolist()) for s in full]
    for a, b in zip(range(60), range(1, 61)):
        both = fingerprints.containment(full[a], full[b])
        want = len(plain[a] & plain[b]) / min(len(plain[a]), len(plain[b])) if plain[a] and plain[b] else plain[a] == plain[b]
        assert both == want
        merged = fingerprints.merged(sketches[a], sketches[b], scale).tolist()
        assert merged == kept(full[a].tolist() + full[b].tolist())


def test_half_of_the_hashes_estimate_containment():
    rng = random.Random(7)
    errors = []
    for _ in range(300):
        a, b = words(rng, rng.randint(20, 120)), words(rng, 120)
        edited = a[: len(a) // 2] + " " + b
        exact, near = (fingerprints.containment(*fingerprints.sketches([a, edited], scale=s)) for s in (1, 2))
        errors.append(abs(exact - near))
    assert np.mean(errors) < 0.08


def test_containment_of_short_texts_is_exact_with_all_hashes():
    rng = random.Random(2)
    for n in range(5, 40):
        short, rest = words(rng, n), words(rng, 600)
        own, inside, less = fingerprints.sketches([short, f"{rest} {short} {rest}", f"{short[:-5]} {rest}"], scale=1)
        assert len(own) == n - 4 and fingerprints.containment(own, inside) == 1
        assert fingerprints.containment(own, less) == (n - 5) / (n - 4)


def test_fingerprint_columns_of_odd_rows(spark):
    df = docs_frame(spark, [None, "", "one", "one two three four five six " * 400]).withColumn("copy", F.col("text"))
    out = fingerprints.fingerprint_columns(df, ["doc_id"], {"print": "text"}, {"near": ("text", "copy")}).collect()
    assert {r.near for r in out} == {1.0} and [r.print == "" for r in sorted(out)] == [True, True, False, False]


# Toxicity --------------------------------------------------------------------------


@pytest.mark.parametrize("block", [4, 16, 400])
def test_nearest_examples_equal_a_full_search(block):
    rng = np.random.default_rng(2)
    index = {str(i): i for i in range(40)}
    texts = [Counter(rng.choice(40, rng.integers(1, 9)).astype(str).tolist()) for _ in range(300)]
    vectors = [toxicity.vector(t, index, rng.random(40) if i else np.ones(40)) for i, t in enumerate(texts)]
    dense = np.zeros((300, 40))
    for row, (terms, weights) in zip(dense, vectors):
        row[terms] = weights
    neighbours = toxicity.Neighbours(vectors, 40, block)
    for i in range(60):
        near, similar = neighbours.nearest(vectors[i], 10)
        best = np.sort(dense @ dense[i])[::-1][:10]
        assert np.allclose(similar, best[best > 1e-12]) and np.allclose(dense[near] @ dense[i], similar)


def test_frequent_terms_have_no_posting_lists():
    everywhere, rare = 0, [1 + i // 2 for i in range(40)]
    vectors = [(np.array([everywhere, r]), np.array([0.6, 0.8])) for r in rare]
    neighbours = toxicity.Neighbours(vectors, 21, 8)
    assert len(neighbours.rows) == 40  # one posting for each rare term of each example
    near, similar = neighbours.nearest(vectors[4], 3)
    assert set(near[:2]) == {4, 5} and np.allclose(similar, [1, 1, 0.36])


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(4)
    texts = [words(rng, 40) + (" dreadful fool" if i % 4 == 0 else "") for i in range(400)] + [None, "", "fool " * 9000]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(301, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score(docs_frame(spark, texts), labels).collect()}
    assert all((got[i].score >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert got[400].score == got[401].score < 0.5 <= got[402].score and got[402].neighbours
    kept = toxicity.without_toxic(docs_frame(spark, texts), labels)
    assert kept.count() == 302 and kept.columns == ["doc_id", "text", "score", "fingerprint"]


# Languages -------------------------------------------------------------------------


def test_viterbi_equals_a_search_of_every_labelling():
    rng = np.random.default_rng(0)
    for _ in range(20):
        scores, first = rng.normal(size=(300, 3)), rng.random(300) < 0.02
        first[0] = True
        got = viterbi.best_labels(scores, first, 1.5)
        best = scores[0]
        for row, new in zip(scores[1:], first[1:]):
            best = np.maximum(best, best.max() - (0 if new else 1.5)) + row
        change = (np.diff(got) != 0) & ~first[1:]
        assert np.isclose(scores[np.arange(300), got].sum() - 1.5 * change.sum(), best.max())


def test_spans_of_mixed_texts(spark):
    rng = random.Random(8)
    sound = {"aa": ("ba", "da", "ga", "la"), "bb": ("sti", "kro", "fte", "mno"), "ru": ("да", "но", "ви", "ск")}

    def say(lang, n):
        return " ".join("".join(rng.choices(sound[lang], k=3)) for _ in range(n))

    rows = [(i, say(lang, 30), lang) for i, lang in enumerate(list(sound) * 20)]
    mixed = say("aa", 20) + " " + say("bb", 10)
    rows += [(100, mixed, None), (101, None, None), (102, "12 !?", "aa"), (103, "", None), (104, say("ru", 1), None)]
    rows += [(105, "\u2764\ufe0f \u0301!", None), (106, "\u2764\ufe0f\u0434\u0438\u0306", None)]  # marks alone; marks on a letter
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [s.lang for s in got[100].spans] == ["aa", "bb"] and got[100].lang_pred == "aa"
    assert got[100].spans[1].start == len(mixed.split(" " + mixed.split(" ")[20])[0]) + 1
    assert [got[i].lang_pred for i in (101, 102, 103, 104)] == ["und", "und", "und", "ru"]
    assert got[105].lang_pred == "und" and not got[105].spans
    assert got[106].lang_pred == "ru" and [(s.start, s.end) for s in got[106].spans] == [(2, 5)]


def test_rare_languages_are_learned_in_a_large_corpus(spark):
    rng = random.Random(9)

    def say(letters):
        return " ".join("".join(rng.choices(letters, k=4)) for _ in range(30))

    rows = [(i, say("abcde"), "aa") for i in range(3000)] + [(i, say("vwxyz"), "bb") for i in range(3000, 3003)]
    df = spark.createDataFrame([*rows, (3003, say("vwxyz"), None)], "doc_id long, text string, lang string")
    out = language.identify(df, settings=language.Settings(texts=50)).filter("doc_id >= 2990").collect()
    assert [r.lang_pred for r in sorted(out)] == ["aa"] * 10 + ["bb"] * 4


# Benchmark passages ----------------------------------------------------------------


def edit_distance(a, window):
    row = [0] * (len(window) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(window, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def test_passages_equal_a_full_edit_search():
    rng = random.Random(6)
    for _ in range(60):
        item = decontamination.plain(words(rng, 14))
        noisy = list(item)
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(len(noisy))
            noisy[at : at + 1] = rng.choice([[], ["q"], [noisy[at], "q"]])
        text = words(rng, 9) + " " + "".join(noisy) + " " + words(rng, 9)
        edits = edit_distance(item, decontamination.plain(text))
        assert decontamination.closest(item, decontamination.plain(text))[0] == edits
        found = decontamination.Passages([(1, item)]).find(text)
        assert [(i, e) for i, e, _ in found] == ([(1, edits)] if edits <= len(item) // 16 else [])


def test_short_items_are_reported_as_whole_words_only(spark):
    texts = ["Why is the SKY\n blue?", "why is the sky blues", "xwhy is the sky blue", "\u5929\u4e3a\u4ec0\u4e48\u662f\u84dd\u7684\u5440", ""]
    bench = spark.createDataFrame([(1, "why is the sky blue"), (2, "\u5929\u4e3a\u4ec0\u4e48\u662f\u84dd\u7684"), (3, " ")], "item_id long, text string")
    found = decontamination.leaked_passages(docs_frame(spark, texts), bench).collect()
    assert {(r.doc_id, r.item, r.edits) for r in found} == {(0, 1, 0), (3, 2, 0)}
    assert decontamination.without_leaks(docs_frame(spark, texts), bench).count() == len(texts)


def test_only_leaked_documents_go(spark):
    rng = random.Random(7)
    items = [words(rng, 20), None, "", "the", words(rng, 20)]
    texts = [None, "", "the end", words(rng, 50) + " " + items[0].upper(), items[0][:40], words(rng, 4000) + items[4]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.leaked_passages(docs_frame(spark, texts), bench).collect()
    assert {(r.doc_id, r.item, r.edits) for r in found} == {(2, 3, 0), (3, 0, 0), (5, 4, 0)}
    assert {r.doc_id for r in decontamination.without_leaks(docs_frame(spark, texts), bench).collect()} == {0, 1, 2, 4}


# Personal data ---------------------------------------------------------------------

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def test_addresses_equal_matches_of_the_pattern():
    rng = random.Random(9)
    for _ in range(3000):
        text = "".join(rng.choices("ab.@- 1", k=30))
        assert [m.span() for m in EMAIL.finditer(text)] == list(personal_data._emails(text))


def test_exact_spans_and_their_checks():
    text = "a@b.example 10.0.0.256, 10.0.0.7, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999, +1 2"
    assert [text[a:b] for a, _, b in personal_data.exact_spans(text)] == [
        "a@b.example", "10.0.0.7", "4111 1111 1111 1111", "+1 (555) 010-9999",
    ]


def test_tagger_gradients():
    model = Tagger(3, size=4)
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    rng = np.random.default_rng(0)
    codes, tags = rng.integers(0, 132, (6, 3)), rng.integers(0, 3, (6, 3))
    grads = model.gradients(codes, tags)[1]
    for name, weights in model.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), weights.shape)
        weights[at] += 1e-4
        up = model.gradients(codes, tags)[0]
        weights[at] -= 2e-4
        assert np.isclose((up - model.gradients(codes, tags)[0]) / 2e-4, grads[name][at], rtol=1e-3)
        weights[at] += 1e-4


def test_windows_cover_every_hint():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choices("ab 1", [30, 30, 30, 1], k=rng.randint(0, 400)))
        step, width = personal_data.STRIDE, personal_data.WINDOW
        want = [s for s in range(0, max(len(text), 1), step) if re.search("[0-9@]", text[s : s + width])]
        assert personal_data.windows(text) == want


def test_personal_data_is_masked_and_found_without_a_plus_sign(spark):
    rng = random.Random(2)

    def phone():
        return f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"

    texts = [f"{words(rng, 9)} {phone()} {words(rng, 9)}" for _ in range(300)] + [words(rng, 30)] * 3
    texts += [None, "", f"{words(rng, 6)} {phone()[1:]} {words(rng, 6)}", words(rng, 3000)]
    out = {r.doc_id: r.text for r in personal_data.without_personal_data(docs_frame(spark, texts)).collect()}
    assert all("<PHONE>" in out[i] and "555" not in out[i] for i in range(300))
    assert [out[i] for i in (300, 303, 304, 306)] == [texts[i] for i in (300, 303, 304, 306)]
    assert "<PHONE>" in out[305]


# Chats, URLs and archives ----------------------------------------------------------


def test_perspectives_of_each_speaker(spark):
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (1, 3, "ann", "Bye")]
    rows += [(2, None, None, "?"), (3, 5, "eve", "x")] + [(4, i, "ab"[i % 2], str(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = perspectives.perspectives(df).collect()
    trained = {}
    for r in sorted(out, key=lambda r: r.part):
        assert r.n_turns <= perspectives.PART_TURNS
        trained.setdefault((r.conv_id, r.assistant), []).extend(r.text[s.start : s.end] for s in r.trained)
    assert trained[1, "ann"] == ["Hi<|end|>", "Bye<|end|>"] and trained[1, "bob"] == ["<|end|>"]
    assert trained[4, "a"] == [f"{i}<|end|>" for i in range(0, 200, 2)] and set(trained) == {
        (1, "ann"), (1, "bob"), (3, "eve"), (4, "a"), (4, "b"),
    }
    ann = next(r.text for r in out if (r.conv_id, r.assistant) == (1, "ann"))
    assert ann.startswith("<|system|>\nBe kind<|end|>\n<|assistant|>\nHi<|end|>\n<|user name=bob|>\n")


@pytest.mark.parametrize("part_turns,parts", [(10_000, 1), (50, 4)])
def test_the_length_of_dialogue_parts_can_be_chosen(spark, part_turns, parts):
    rows = [(4, i, "ab"[i % 2], str(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = perspectives.perspectives(df, part_turns=part_turns, context_turns=5).where("assistant = 'a'").collect()
    assert sorted(r.n_turns for r in out) == [200 // parts] * parts
    assert sum(len(r.trained) for r in out) == 100


def test_later_parts_of_a_dialogue_have_context(spark):
    """Made-up turns, numbered in hundreds, with a narrator who speaks first and then now and then."""
    who = ["system" if i % 7 == 0 else "ab"[i % 2] for i in range(400)]
    rows = [(1, 100 * i, who[i], f"t{i}") for i in range(400)] + [(2, i, "ab"[i % 2], f"t{i}") for i in range(60, 70)]
    out = perspectives.perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {(r.conv_id, r.assistant, r.part): r for r in out.repartition(1).collect()}
    assert set(got) == {(1, v, p) for v in "ab" for p in range(7)} | {(2, "a", 0), (2, "b", 0)}
    for (conv, viewer, part), r in got.items():
        if conv == 2:
            assert r.n_turns == 10
            continue
        start, end = 64 * part, min(64 * part + 64, 400)
        scenes = [i for i in range(start) if who[i] == "system"]
        shown = sorted({*scenes[:16], *scenes[-16:], *range(max(start - 16, 0), end)})
        assert [int(n) for n in re.findall(r"\nt(\d+)<", r.text)] == shown and r.n_turns == end - start
        trained = [r.text[s.start : s.end] for s in r.trained]
        assert trained == [f"t{i}<|end|>" for i in range(start, end) if who[i] == viewer]


def test_url_verdicts(spark):
    rules = [url_filter.Rule("allow", "com/"), url_filter.Rule("block", "bad.com/x/"), url_filter.Rule("block", "net/")]
    urls = ["http://A.BAD.com/x/1?q", "http://bad.com/y", "https://notbad.com/x/", "x.net/", None, "http://a.net/", "ftp://k.org"]
    urls += [f"http://good{i}.com/page" for i in range(60)] + [f"http://s{i}.net/9{i}77?a=1&b=2" for i in range(60)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [r for r in sorted(url_filter.judge(df, rules).collect())]
    assert [(r.host, r.path, r.rule) for r in got[:7]] == [
        ("a.bad.com", "/x/1", "bad.com/x/"), ("bad.com", "/y", "com/"), ("notbad.com", "/x/", "com/"),
        ("", "", None), ("", "", None), ("a.net", "/", "net/"), ("k.org", "", None),
    ]
    assert [r.verdict for r in got[:3]] == ["block", "allow", "allow"] and {r.verdict for r in got} == {"allow", "block"}
    learned = [r.blocked for r in got[7:]]
    assert max(learned[:60]) < 0.5 < min(learned[60:])
    assert {r.verdict for r in url_filter.judge(df, []).collect()} == {"allow"}


def test_merged_runs_are_sorted():
    rng = random.Random(0)
    for k in range(9):
        runs = [sorted(rng.choices(range(50), k=rng.randint(0, 20))) for _ in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(x for r in runs for x in r)


def test_archives_give_back_every_capture(spark, tmp_path):
    long = "é" * 70
    pages = [(3, "http://b.com/\r\nX: 1", long), (1, "http://a.com/", long), (2, None, None), (4, "http://a.com/", "WARC/1.1\r\n\r\n" * 20), (5, "http://a.com/", "short"), (6, "http://a.com/", "short")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("captured_at", F.timestamp_seconds(F.col("page_id")))
    warc.write_archives(df, str(tmp_path / "w"))
    out = warc.capture_histories(warc.read_runs(spark, str(tmp_path / "w"))).collect()
    got = {int(r.id): (r.record_type, r.payload_bytes, r.refers_to) for r in out}
    assert got == {1: ("response", 140, None), 3: ("revisit", 140, "1"), 2: ("response", 0, None), 4: ("response", 240, None), 5: ("response", 5, None), 6: ("response", 5, None)}
    order = [(r.url_key, r.captured_us) for r in sorted(out, key=lambda r: (r["range"], r.place))]
    assert order == sorted(order)


def test_empty_tables(spark):
    none = docs_frame(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for out in (
        simhash.near_duplicates(none),
        toxicity.score(none, labels),
        language.identify(none.withColumn("lang", F.lit("en"))),
        decontamination.leaked_passages(none, items),
        decontamination.without_leaks(none, items),
        personal_data.find(none),
        url_filter.judge(spark.createDataFrame([], "page_id long, url string"), [url_filter.Rule("allow", "com/")]),
    ):
        assert out.count() == 0
