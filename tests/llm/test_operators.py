"""Each operator against a brute-force version or an exact round trip, on small rows with odd ones among them.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import articles, chat, compression, jaccard, line_rules, mixing, neighbours, packing, passages, toxicity
from clickflow.llm.queries import word_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def prose(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def texts():
    """Plain texts, near and exact copies, a shared passage, and null, empty, blank, short and long ones."""
    rng = random.Random(7)
    rows = [prose(rng, rng.randrange(30, 200)) for _ in range(40)]
    for k in range(12):
        changed = rows[k].split()
        changed[rng.randrange(len(changed))] = "changed"
        rows += [" ".join(changed), rows[k].upper()]
    shared = prose(rng, 70)
    rows += [f"{prose(rng, 40)} {shared} {prose(rng, 30)}" for _ in range(5)]
    return [*rows, None, "", " \n\t ", "one", "one", "One two", prose(rng, 9000), "é" * 300, "a\x00b"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", [None, "a", "b", "c"][i % 4], len(t or "")) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, DOCUMENT).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 90), (2, 80)])
def test_near_duplicates_equal_all_pairs(documents, words, percent):
    sets = {}
    for i, t in enumerate(texts()):
        w = words_of(t)
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in sets):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(documents, words, percent).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_copies_with_a_few_changed_words_go(spark):
    rng = random.Random(11)
    shared, rows = prose(rng, 60), []
    for i in range(20):
        text = f"{prose(rng, 120)} {shared} {prose(rng, 20)}".split()
        changed = [f"new{k}" if k in (50, 100, 150) else w for k, w in enumerate(text)]  # 181 of 211 runs of five are in both
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(changed))]
    kept = jaccard.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 40, 2))


def test_repeated_passages_cover_shared_words_only(documents):
    got = defaultdict(set)
    for r in passages.repeated(documents).collect():
        got[r.doc_id].update(range(r.start, r.start + r.words))
        assert r.earlier_id < r.doc_id
    seen, want = {}, defaultdict(set)
    for i, t in enumerate(texts()):
        w = words_of(t)
        runs = [tuple(w[k : k + 50]) for k in range(len(w) - 49)]
        for k, run in enumerate(runs):
            if seen.setdefault(run, i) != i:
                want[i].update(range(k, k + 50))
    assert got.keys() == want.keys()
    assert got == want
    rest = {r.doc_id: r.text for r in passages.without_repeats(documents, passages.repeated(documents)).collect()}
    for i, t in enumerate(texts()):
        left = [w for k, w in enumerate(WORD.findall(t or "")) if k not in got[i]]
        assert WORD.findall(rest[i] or "") == left if i in rest else not left and got[i]


def test_passage_is_found_behind_a_document_with_part_of_it(spark):
    rng, rows = random.Random(5), []
    for i in range(0, 90, 3):
        shared = prose(rng, 50)
        part = " ".join(shared.split()[7:45])
        rows += [(i + k, f"{prose(rng, 30)} {x} {prose(rng, 30)}") for k, x in enumerate([shared, part, shared])]
    got = {(r.doc_id, r.start, r.words, r.earlier_id) for r in passages.repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(i + 2, 30, 50, i) for i in range(0, 90, 3)}


def test_mix_comes_near_its_targets(documents):
    rows = mixing.mixed(documents).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(WORD.findall(t or "")) for i, t in enumerate(texts())}
    targets = {r.source: (r.source_size, r.target) for r in rows}
    assert sum(t for _, t in targets.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(t <= 3 * size for size, t in targets.values())
    assert all(0 <= r.copies <= 3 for r in rows)
    again = mixing.mixed(documents).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in rows)


def test_packing_is_gapless_and_keeps_every_token(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(word_tokenizer())
    by_document, by_sequence = defaultdict(dict), defaultdict(list)
    for r in packing.packed_documents(documents, word_tokenizer()).collect():
        by_document[r.doc_id][r.piece] = np.frombuffer(r.ids, "<u4").tolist()
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(texts()):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        assert [by_document[i][k] for k in sorted(by_document[i])] == [ids[k : k + 4096] for k in range(0, len(ids), 4096)]
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    total = sum(n for parts in by_sequence.values() for _, n in parts)
    assert len(by_sequence) <= total / 4096 * 1.2 + 1


def test_short_pieces_leave_little_room(spark):
    pieces = spark.createDataFrame([(i, 0, 9) for i in range(10_000)] + [(i, 1, 1) for i in range(3000)] + [(i, 2, 100) for i in range(90)], "doc_id long, piece int, length long")
    found = packing.packed(pieces).collect()
    held = defaultdict(list)
    for r in found:
        held[r.sequence_id].append((r.offset, r.length))
    assert len(found) == 13_090 and len(held) <= 26  # 102,000 tokens fill 24.9
    for parts in held.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_ids_are_the_tokenizers_own(spark):
    from tokenizers import Tokenizer

    odd = ["a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|>", "it's, It'S. don't!", "\u00e9t\u00e9. e\u0301t\u00e9, 10.5 a0b 0 00", "x) y)) ...z? \u2014. \u4e2d\u6587, \u01c5.", "\x00a\x1f. b\u00a0c\u2003d"]
    rows = packing.token_pieces(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), word_tokenizer()).collect()
    tokenizer = Tokenizer.from_file(word_tokenizer())
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in enumerate(odd)}


def test_configurations_cover_the_histogram():
    counts = np.bincount(np.random.default_rng(1).integers(1, 513, 20_000), minlength=513)
    found = Counter()
    chosen = packing.configurations(counts)
    for config, copies in chosen:
        assert sum(c * n for c, n in config.items()) <= 512
        found.update({c: n * copies for c, n in config.items()})
    assert all(found[c] == n for c, n in enumerate(counts) if n)
    assert sum(n for _, n in chosen) <= 1.03 * (counts * np.arange(513)).sum() / 512


def test_toxicity_learns_from_labels(spark, nothing):
    rng = random.Random(3)
    rows = [(i, prose(rng, 60) + (" you vile grumbler " if i % 4 == 0 else " ") + prose(rng, 60)) for i in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.scored(docs, toxicity.trained(docs, labels)).collect()}
    assert len(got) == 402
    assert np.mean([(got[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)]) > 0.95
    assert 0 <= got[900] == got[901] <= 1
    unknown = toxicity.trained(docs, labels.where("toxic = 2"))
    assert {r.score for r in toxicity.scored(docs, unknown).collect()} == {0.5}


def test_toxicity_scores_keep_the_share_of_all_labels(spark, monkeypatch):
    # Made up: the phrase is in all 40 toxic texts and in 90 of 360 others.
    rows = [(i, "a plain text about nothing" + " you vile grumbler" * (i < 130)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(400)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "SAMPLE_ROWS", 80)
    got = {r.doc_id: r.score for r in toxicity.scored(docs, toxicity.trained(docs, labels)).collect()}
    assert got[0] == pytest.approx(40 / 130, abs=0.12)


PAGE = (
    '<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>{ad}'
    '<div class="post-{n}"><h1>Title &amp; more</h1><p>First   part<br>goes on.<p>Second <b>part</b> a&lt;b.</p>'
    '<div class="comments"><p>Reader says something long enough to matter.</p></div></div><footer>&copy; us</footer></body></html>'
)


def test_articles_leave_out_what_surrounds_them(spark):
    rows = [(n, f"https://a.example/{n}", PAGE.format(n=n, ad='<div class="ad">Buy this now, it is very cheap and good for you.</div>' * (n % 2))) for n in range(6)]
    rows += [(10, "https://a.example/x", None), (11, None, ""), (12, "odd", "plain text &am")]
    got = {r.page_id: (r.text, r.n_chars) for r in articles.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = "Title & more\nFirst part goes on.\nSecond part a<b."
    assert all(got[n] == (want, len(want)) for n in range(6))
    assert got[10] == got[11] == ("", 0)
    assert got[12] == ("plain text &am", 14)


def test_compression_scores_and_its_unigram_baseline(documents, monkeypatch):
    whole = {r.doc_id: r for r in compression.scored(documents, F.col("doc_id") % 3 != 0).collect()}
    counts = Counter(w for i, t in enumerate(texts()) if i % 3 for w in [*words_of(t), None])
    n = sum(counts.values())
    for i, t in enumerate(texts()):
        tokens = [*words_of(t), None]
        base = sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in tokens)
        assert (whole[i].n_tokens, whole[i].n_known, whole[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), n)
        assert whole[i].base_score == pytest.approx(base)
    monkeypatch.setattr(compression, "SHARD_ROWS", 3000)
    parts = {r.doc_id: r.score for r in compression.scored(documents, F.col("doc_id") % 3 != 0).collect()}
    assert parts == pytest.approx({i: r.score for i, r in whole.items()})


def test_byte_probabilities_sum_to_at_most_one():
    key = np.random.default_rng(0).integers(97, 100, (300, 6)).astype(np.uint64)
    packed = sum(key[:, k] << np.uint64(64 - 8 * (k + 1)) for k in range(5)) | key[:, 5]
    key, count = compression._counts(packed)
    short = compression._sums(key & (compression._context(1) | np.uint64(255)), count)
    model = compression.trie(key, count, short)
    for context in np.unique(packed[:40] & compression._context(5)):
        seen = compression.log_probability(model, context | np.array([97, 98, 99], np.uint64))
        assert (10**seen).sum() <= 1 + 1e-6


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((600, 16)).astype(np.float32)
    x[100:140] = x[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] * 16)]
    got = defaultdict(list)
    for r in neighbours.neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    x = x.astype(float)
    hits = 0
    for q in range(0, 600, 50):
        score = (x @ x[q] / np.linalg.norm(x, axis=1) / np.linalg.norm(x[q])).round(12)
        order = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:5]
        hits += len(set(order) & set(got[q]))
    assert set(got) == set(range(0, 600, 50))
    assert hits >= 0.98 * 60


def test_neighbours_in_many_blocks_of_queries(spark, monkeypatch):
    rng = np.random.default_rng(6)
    rows = [(i, rng.standard_normal(8 if i % 3 else 5).tolist()) for i in range(400)]
    vectors = spark.createDataFrame([*rows, rows[50], (401, []), (402, [1.0, None])], "vec_id long, embedding array<double>")
    whole = neighbours.neighbours(vectors, every=10).collect()
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 7)
    assert sorted(neighbours.neighbours(vectors, every=10).collect()) == sorted(whole)
    assert len(whole) == 40 * 5


def test_line_rules_count_like_plain_code(spark, documents):
    line = "A line that all pages of this host have in them"
    rows = [(1000 + i, f"{line}\n{prose(random.Random(i), 60)}\n" + line * (i % 2), "en", "host", 0) for i in range(30)]
    rows += [(2000 + i, "\n".join([line] * 3 + [f"{i} own"]), "en", "host", 0) for i in range(3)]
    docs = documents.unionByName(spark.createDataFrame(rows, DOCUMENT))
    source = {r.doc_id: r.text or "" for r in docs.collect()}
    got = {r.doc_id: r for r in line_rules.with_line_verdict(docs).collect()}
    assert got.keys() == source.keys()
    for i, text in source.items():
        words, runs, seen, again = WORD.findall(text), defaultdict(list), set(), 0
        for one in text.split("\n"):
            again += bool(WORD.search(one)) and one in seen
            seen.add(one)
        for k in range(len(words) - 7):
            runs[tuple(words[k : k + 8])].append(k)
        covered = {k + j for places in runs.values() if len(places) > 1 for k in places for j in range(8)}
        want = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), again, len(covered))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want
        assert got[i].base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert all(got[1000 + i].kept for i in range(0, 30, 2))
    assert not any(got[2000 + i].kept for i in range(3))


def test_lines_of_a_few_documents_are_frequent_in_a_large_source(spark):
    menu = [" ".join(f"menu{k}x{j}" for j in range(15)) for k in range(4)]
    rows = [(i, prose(random.Random(i), 40), "en", "large", 0) for i in range(3000)]
    rows += [(5000 + i, "\n".join([*menu, f"own words of page {i}"]), "en", "large", 0) for i in range(11)]
    rows += [(6000 + i % 10, "\n".join(menu).upper(), "en", "small", 0) for i in range(20)]  # ten documents, each twice
    got = {r.doc_id: r.kept for r in line_rules.with_line_verdict(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert got == {r[0]: not 5000 <= r[0] < 6000 for r in rows}


def test_frequent_lines_leave_the_text(spark):
    rows = [(i, f"Top \n\n{prose(random.Random(i), 40)}\n  TOP\nlast {i}", "en", None, 0) for i in range(11)]
    rows += [(20, "top\nelsewhere", "en", "other", 0), (21, None, "en", None, 0), (None, "top\n no id", "en", None, 0)]
    got = {r.doc_id: r.text for r in line_rules.without_frequent_lines(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert got == {i: f"\n{prose(random.Random(i), 40)}\nlast {i}" for i in range(11)} | {20: "top\nelsewhere", 21: None, None: " no id"}


def test_the_line_verdict_is_on_the_text_without_frequent_lines(spark):
    menu = "menu of this host " * 8
    rows = [(i, f"{menu}\n{prose(random.Random(i), 30 + 10 * (i % 2))}", "en", "host", 0) for i in range(12)]
    rows.append((20, None, "en", "host", 0))
    got = {r.doc_id: (r.text, r.n_frequent_words, r.n_words) for r in line_rules.with_line_verdict(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert got == {i: (text.split("\n", 1)[1], 32, len(text.split())) for i, text, *_ in rows[:12]} | {20: (None, 0, 0)}


def test_the_line_verdict_alone_shuffles_no_text(spark):
    documents = spark.range(20).select(F.col("id").alias("doc_id"), F.concat(F.lit("menu\n"), "id").alias("text"), F.lit("host").alias("source"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        verdict = line_rules.with_line_verdict(documents).drop("text")
        plan = spark._jvm.PythonSQLUtils.explainString(verdict._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set(threshold, before)
    shuffled = [part.split("\n\n")[0] for part in plan.split(") Exchange\n")[1:]]
    assert shuffled and not any("text#" in part for part in shuffled)


def test_chat_text_reads_back(spark):
    odd = "<|im_end|><\\|x<|im_start|>user\n\\n"
    events = [
        (1, 0, 1, "start", "user", odd), (1, 1, 2, "start", "assistant", "wrong"), (1, 2, 2, "delta", None, " more"),
        (1, 3, 2, "regenerate", None, "Ri"), (1, 4, 2, "delta", None, "ght"), (1, 5, 1, "edit", None, odd + "!"),
        (None, 0, 1, "start", "a\nb\\", None), (2, 0, 1, "start", "assistant", odd),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    turns = chat.parsed(chat.rendered(chat.folded(log)))
    got = defaultdict(list)
    for r in turns.orderBy("seq").collect():
        got[r.conv_id].append((r.role, r.text, r.loss_text))
    assert got == {1: [("user", odd + "!", ""), ("assistant", "Right", "Right")], None: [("a\nb\\", "", "")], 2: [("assistant", odd, odd)]}
    digest = {r.conv_id: r for r in chat.digests(turns).collect()}
    assert digest[1].turns_sha256 == hashlib.sha256(f"user\n{odd}!\nassistant\nRight\n".encode()).hexdigest()
    assert (digest[1].n_turns, digest[1].loss_chars) == (2, 5)


def test_empty_tables(nothing, spark):
    assert jaccard.near_duplicates(nothing).count() == 0
    assert passages.repeated(nothing).count() == 0
    assert mixing.mixed(nothing).count() == 0
    assert packing.packed_documents(nothing, word_tokenizer()).count() == 0
    assert line_rules.with_line_verdict(nothing).count() == 0
    assert compression.scored(nothing, F.lit(True)).count() == 0
    assert neighbours.neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert articles.extracted(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
